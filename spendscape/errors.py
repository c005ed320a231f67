"""Exceptions for problems that the caller can fix."""


class InputError(ValueError):
    """The input data or settings are invalid for the job."""


class NotEnoughDataError(InputError):
    """The input has too few valid or distinct rows to fit the model."""


class NotConvergedError(InputError):
    """The fit did not converge after far more iterations than typical data requires."""


class MissingColumnsError(InputError):
    """The input is missing columns required by a model or job."""


class ModelMismatchError(InputError):
    """A saved model is incompatible with the model it is paired with."""
