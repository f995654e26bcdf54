"""A self-join of documents on the Jaccard similarity of their word n-grams, by MinHash banding.

1. Exact copies collapse into one text, which gets a hash per band.
2. Band hashes are shuffled and counted. A bucket is cut into blocks of bounded size, and each pair of
   its blocks is a *tile*, the unit of work. So a bucket of any size spreads over many tasks.
3. A pair belongs to the first band in which it meets. Tiles work that out from the hashes alone, and
   only then are the texts that they still need sent to them.
4. Tiles verify their pairs on the full n-gram sets. They emit no pairs, only each text's number of
   links and a spanning forest, whose connected components are the classes.

No bucket and no list of partners is capped. A link can be missed only by the chance that the banding
leaves, and a false one could come only from a collision of 64-bit n-gram hashes.

Counting the links among n different near copies takes n * n / 2 comparisons, however they are spread.
Deduplication needs only the classes, so it skips the pairs that are known to be connected already.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulwatch.llm.components import connected_components
from haulwatch.llm.frames import (
    ROW_WISE_BYTES,
    iter_with_memory_release,
    slices,
    to_valid_text,
    add_computed_columns,
)
from haulwatch.llm.minhash import (
    Banding,
    band_hashes,
    hash_ngram_sets,
    intersection_sizes,
)
from haulwatch.operators.joins import join_group_values
from haulwatch.session import checkpoint, releasing_shuffles, get_shuffle_partitions

_TILE_KEY_COLUMNS = ("bucket", "low_block", "high_block")
_OUTPUT_ROWS = 10_000
# A full tile has about a million pairs, of which this many are worked on at a time.
_PAIRS_PER_CHUNK = 1 << 16
# From here on, checking a bucket's blocks against themselves first costs less than it saves.
_IS_HOT_BUCKET = "blocks > 4"


@dataclass(frozen=True)
class JaccardSettings:
    """Texts are linked at a similarity of ``threshold`` or more between their sets of ``n``-word runs.

    ``recall`` is the chance of finding a pair right at the threshold, and more similar pairs are surer
    still. A block holds about ``block_texts`` texts or ``block_ngrams`` n-grams, whichever is less.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 200
    block_texts: int = 1_024
    block_ngrams: int = 1 << 19
    seed: int = 0

    @property
    def banding(self) -> Banding:
        """The bands and rows that reach the recall."""
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


class _TileMember(NamedTuple):
    """A text in a tile. ``earlier`` are its hashes in the bands before the tile's."""

    tile: tuple[int, int, int]
    digest: bytes
    block: int
    size: int
    copies: int
    earlier: np.ndarray
    ngrams: np.ndarray | None


def jaccard_join(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id``, ``n_links`` and ``n_copies``.

    ``n_links`` counts the other rows that are similar enough, of which ``n_copies`` have the very same
    text. A class is all that links connect, and ``class_id`` is its least id. Case and the kind of white
    space do not matter, and a text of under ``n`` words is one n-gram. A text without words, such as a null
    one, has no links. Rows with a null or a repeated id are documents like any other.
    """
    with releasing_shuffles(docs.sparkSession):
        rows = _compute_signatures(docs, settings, id_column, text)
        texts = _cluster_texts(docs, rows, settings, text, count_links=True)
        return join_group_values(
            rows.select("id", "digest", "row"), texts, ["digest"], spread_by="row"
        ).select(
            col("id").alias(id_column),
            expr("if(size > 0, keeper.id, id) AS class_id"),
            expr("if(size > 0, row_count - 1 + links, 0) AS n_links"),
            expr("if(size > 0, row_count - 1, 0) AS n_copies"),
        )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Of each class of ``jaccard_join``, one row with the least id, with all its columns as they were.

    Null ids go last. A repeated row stays once, and texts without words stay once per id.
    """
    with releasing_shuffles(docs.sparkSession):
        rows = _compute_signatures(docs, settings, id_column, text)
        texts = _cluster_texts(docs, rows, settings, text, count_links=False)
        keepers = texts.where("size > 0 AND digest = keeper.digest").select(
            "keeper.id", "digest"
        )
        wordless = rows.where("size = 0").select("id", "digest").distinct()
        kept = checkpoint(
            keepers.union(wordless).select(struct("id", "digest").alias("key"))
        )
    keyed = docs.select(
        struct(col(id_column).alias("id"), _digest(text)).alias("key"),
        struct("*").alias("document"),
    )
    return keyed.dropDuplicates(["key"]).join(kept, "key").select("document.*")


def _digest(text: str) -> Column:
    return substring(unhex(sha2(to_valid_text(text), 256)), 1, 16).alias("digest")


def _compute_signatures(
    docs: DataFrame, settings: JaccardSettings, id_column: str, text: str
) -> DataFrame:
    """Per row: ``id``, its text's ``digest``, its number of n-grams as ``size``, and its ``bands``."""
    banding = settings.banding

    def sign(texts: pa.Array) -> tuple:
        sets = hash_ngram_sets(texts, settings.n)
        return list(map(len, sets)), list(band_hashes(sets, banding, settings.seed))

    rows = docs.select(
        col(id_column).alias("id"), _digest(text), to_valid_text(text).alias("text")
    )
    signed = add_computed_columns(
        rows, col("text"), sign, "size long, bands array<long>"
    ).drop("text")
    return checkpoint(signed.withColumn("row", monotonically_increasing_id()))


def _cluster_texts(
    docs: DataFrame,
    rows: DataFrame,
    settings: JaccardSettings,
    text: str,
    count_links: bool,
) -> DataFrame:
    """Per distinct text: ``size``, ``row_count``, ``links`` to rows of other texts, and its class's ``keeper``."""
    texts = checkpoint(
        rows.groupBy("digest", "size", "bands").agg(
            count("*").alias("copies"), F.min("id").alias("id")
        )
    )
    signatures = texts.where("size > 0").drop("id")
    verify = partial(
        _verified_tiles,
        signatures,
        docs.select(_digest(text), to_valid_text(text).alias("text")),
        settings,
    )

    banded = signatures.select(
        "digest", "size", posexplode("bands").alias("band", "bucket")
    )
    blocked = checkpoint(
        _assign_blocks(banded.withColumn("is_settled", lit(False)), settings)
    )
    crowded = blocked.where(_IS_HOT_BUCKET)
    if count_links or crowded.isEmpty():
        verified = verify(_expand_block_pairs(blocked))
    else:
        within_blocks = verify(crowded.withColumn("other", col("block")))
        blocked = blocked.where(f"NOT {_IS_HOT_BUCKET}").unionByName(
            _reblock_hot_buckets(crowded, within_blocks, settings)
        )
        verified = within_blocks.union(verify(_expand_block_pairs(blocked)))

    components = connected_components(verified.select("digest", "root")).toDF(
        "digest", "component"
    )
    links = verified.groupBy("digest").agg(F.sum("links").alias("links"))
    members = checkpoint(
        texts.join(links, "digest", "left")
        .join(components, "digest", "left")
        .selectExpr(
            "digest",
            "size",
            "copies",
            "coalesce(links, 0) AS links",
            "coalesce(component, digest) AS component",
            "struct(id IS NULL AS is_last, id, digest) AS itself",
        )
    )
    linked = members.where("links > 0")
    classes = linked.groupBy("component").agg(
        F.min("itself").alias("keeper"), count("*").alias("row_count")
    )
    columns = ("digest", "size", "copies AS row_count", "links")
    return (
        join_group_values(linked, classes, ["component"], spread_by="digest")
        .selectExpr(*columns, "keeper")
        .union(members.where("links = 0").selectExpr(*columns, "itself"))
    )


def _assign_blocks(banded: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Give a ``block`` to each text of each bucket with a pair to check, of which one must not be settled.

    The first ``open_blocks`` of a bucket's ``blocks`` hold its open texts, and the rest the settled ones.
    """

    def blocks_for(members: str) -> str:
        texts = f"count_if({members})"
        ngrams = f"sum(if({members}, size, 0))"
        return f"least(ceil(greatest({texts} / {settings.block_texts}, {ngrams} / {settings.block_ngrams})), {texts})"

    buckets = banded.groupBy("bucket").agg(
        expr("count(*) AS row_count"),
        expr(f"{blocks_for('NOT is_settled')} AS open_blocks"),
        expr(f"{blocks_for('NOT is_settled')} + {blocks_for('is_settled')} AS blocks"),
    )
    shared = join_group_values(
        banded, buckets.where("row_count > 1 AND open_blocks > 0"), ["bucket"], "digest"
    )
    lot = "xxhash64(digest, bucket)"
    block = f"if(is_settled, open_blocks + pmod({lot}, blocks - open_blocks), pmod({lot}, open_blocks))"
    return shared.withColumn("block", expr(block)).drop("row_count")


def _expand_block_pairs(blocked: DataFrame) -> DataFrame:
    """Each text once for every ``other`` block that it has to meet. Settled ones need not meet each other."""
    return blocked.withColumn(
        "other", expr("explode(sequence(0L, if(is_settled, open_blocks, blocks) - 1))")
    )


def _reblock_hot_buckets(
    crowded: DataFrame, within_blocks: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """Block crowded buckets anew, with each one's largest family settled: known to be of one class.

    The families come from checking each block only against itself, which takes linear time. As every band
    deals its blocks differently, that connects nearly all of a large group of near copies.
    """
    families = connected_components(within_blocks.select("digest", "root")).toDF(
        "digest", "family"
    )
    members = crowded.join(families, "digest", "left").selectExpr(
        "digest", "size", "band", "bucket", "coalesce(family, digest) AS family"
    )
    largest = (
        members.groupBy("bucket", "family")
        .agg(count("*").alias("texts"))
        .groupBy("bucket")
        .agg(
            max_by("family", struct("texts", "family")).alias("largest"),
            F.sum("texts").alias("row_count"),
        )
    )
    marked = join_group_values(members, largest, ["bucket"], spread_by="digest")
    return _assign_blocks(
        marked.selectExpr(
            "digest", "size", "band", "bucket", "family = largest AS is_settled"
        ),
        settings,
    )


def _verified_tiles(
    signatures: DataFrame,
    contents: DataFrame,
    settings: JaccardSettings,
    meetings: DataFrame,
) -> DataFrame:
    """Check each text's ``block`` against the ``other`` blocks given for it: ``digest``, ``root``, ``links``."""
    members = meetings.selectExpr(
        "bucket",
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
        "digest",
        "block",
        "band",
    )
    needed = _map_tiles(
        members.join(signatures, "digest"),
        partial(_find_candidate_members, settings),
        "bucket long, low_block long, high_block long, digest binary, block long, band int",
    )
    verified = _map_tiles(
        checkpoint(needed)
        .join(signatures, "digest")
        .join(contents.dropDuplicates(["digest"]), "digest"),
        partial(_verify_candidate_pairs, settings),
        "digest binary, root binary, links long",
    )
    return checkpoint(
        verified.groupBy("digest", "root").agg(F.sum("links").alias("links"))
    )


def _map_tiles(members: DataFrame, work: partial, schema: str) -> DataFrame:
    """Bring each tile's members together, and collect the rows that ``work`` makes of all tiles in turn."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def work_on_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(work(iter_with_memory_release(batches)), _OUTPUT_ROWS):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return (
        members.withColumn("earlier", F.slice("bands", 1, "band"))
        .drop("bands", "band")
        .repartition(get_shuffle_partitions(members.sparkSession), *_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS)
        .mapInArrow(work_on_tiles, fields)
    )


def _iter_tile_members(
    batch: pa.RecordBatch, ngrams: Iterable
) -> Iterator[_TileMember]:
    tiles = zip(*(batch[name].to_numpy().tolist() for name in _TILE_KEY_COLUMNS))
    numbers = (batch[name].to_numpy().tolist() for name in ("block", "size", "copies"))
    earlier = batch["earlier"].to_numpy(zero_copy_only=False)
    return map(
        _TileMember, tiles, batch["digest"].to_pylist(), *numbers, earlier, ngrams
    )


def _find_candidate_pairs(
    members: Iterable[_TileMember], threshold: float
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Per tile, its two sides and which of their pairs meet here first and are near enough in size."""
    for (_, low_block, high_block), group in groupby(members, attrgetter("tile")):
        left = right = list(group)
        if low_block != high_block:
            left, right = (
                [member for member in left if member.block == block]
                for block in (low_block, high_block)
            )
        if not (left and right):
            continue
        sizes, other_sizes = (
            np.array([member.size for member in side]) for side in (left, right)
        )
        one, other = (
            np.array([member.earlier for member in side]).T.copy()
            for side in (left, right)
        )
        wanted = np.empty((len(left), len(right)), bool)
        for rows in _iter_row_slices(wanted):
            ratios = np.minimum.outer(sizes[rows], other_sizes) / np.maximum.outer(
                sizes[rows], other_sizes
            )
            wanted[rows] = (ratios >= threshold) & (
                one[:, rows, None] != other[:, None, :]
            ).all(axis=0)
        yield left, right, np.triu(wanted, 1) if left is right else wanted


def _iter_row_slices(pairs: np.ndarray) -> Iterator[slice]:
    """Cut a matrix of pairs into runs of whole rows."""
    height = max(_PAIRS_PER_CHUNK // pairs.shape[1], 1)
    return (slice(top, top + height) for top in range(0, len(pairs), height))


def _find_candidate_members(
    settings: JaccardSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    members = (
        member
        for batch in batches
        for member in _iter_tile_members(batch, [None] * len(batch))
    )
    for left, right, wanted in _find_candidate_pairs(members, settings.threshold):
        sides = zip([*left, *right], [*wanted.any(axis=1), *wanted.any(axis=0)])
        for member in {
            member.digest: member for member, is_needed in sides if is_needed
        }.values():
            yield *member.tile, member.digest, member.block, len(member.earlier)


def _verify_candidate_pairs(
    settings: JaccardSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    parts = (
        batch[part]
        for batch in batches
        for part in slices(batch["text"], ROW_WISE_BYTES)
    )
    members = (
        member
        for part in parts
        for member in _iter_tile_members(
            part, hash_ngram_sets(part["text"], settings.n)
        )
    )
    for left, right, wanted in _find_candidate_pairs(members, settings.threshold):
        left_sets = [member.ngrams for member in left]
        common = intersection_sizes(
            left_sets,
            left_sets if left is right else [member.ngrams for member in right],
            wanted,
        )

        everyone = sorted(
            left if left is right else [*left, *right], key=attrgetter("digest")
        )
        number = {member.digest: index for index, member in enumerate(everyone)}
        lefts, rights = (
            np.array([number[member.digest] for member in side])
            for side in (left, right)
        )
        sizes, copies = np.array(
            [(member.size, member.copies) for member in everyone]
        ).T
        links, roots = np.zeros(len(everyone)), np.arange(len(everyone))
        for rows in _iter_row_slices(wanted):
            one, other = (
                side[picks]
                for side, picks in zip((lefts[rows], rights), np.nonzero(wanted[rows]))
            )
            shared = common[: len(one)]
            common = common[len(one) :]
            is_link = (
                shared / (sizes[one] + sizes[other] - shared) >= settings.threshold
            )
            one, other = np.append(one[is_link], other[is_link]), np.append(
                other[is_link], one[is_link]
            )
            links += np.bincount(one, copies[other], len(everyone))
            roots = _update_component_roots(one, other, roots)
        yield from (
            (everyone[i].digest, everyone[roots[i]].digest, int(links[i]))
            for i in np.flatnonzero(links)
        )


def _update_component_roots(
    one: np.ndarray, other: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """For each node, the least that it is connected to, given the ``roots`` so far and more edges, each both ways."""
    while (apart := roots[one] != roots[other]).any():
        one, other = one[apart], other[apart]
        np.minimum.at(roots, roots[one], roots[other])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
