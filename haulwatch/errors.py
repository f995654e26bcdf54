"""Exception types that callers may want to handle separately."""


class HaulwatchError(Exception):
    """Base class for all data and configuration errors raised by this package."""


class SetupError(HaulwatchError):
    """A job's required configuration or saved state is missing or invalid."""


class SchemaError(HaulwatchError):
    """An input column is missing or has the wrong type."""


class ModelError(HaulwatchError):
    """A model's components are inconsistent or exceed the size limit."""


class NoTrainingRowsError(HaulwatchError):
    """No valid transfers are available for training."""


class NothingPublishedError(HaulwatchError):
    """A folder contains no committed version."""


class DeliveryError(HaulwatchError):
    """A search index did not accept all documents."""
