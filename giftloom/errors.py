"""Custom exceptions raised by the jobs."""


class GiftloomError(Exception):
    """Base class for all giftloom exceptions."""


class InvalidInputError(GiftloomError):
    """The input data violates a validation rule that the job was configured to enforce."""


class ModelNotFoundError(GiftloomError):
    """The requested model version does not exist."""


class OutOfOrderRunError(GiftloomError):
    """A daily run was started for an earlier date than a previous run."""


class ConvergenceError(GiftloomError):
    """An optimization reached its iteration limit before converging."""
