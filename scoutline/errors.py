"""Exception types that callers can handle individually."""


class ScoutlineError(Exception):
    """Base class for all Scoutline errors."""


class MalformedLogError(ScoutlineError, ValueError):
    """A malformed log or an unmapped slot was found in strict mode."""


class UnknownLeagueError(ScoutlineError, ValueError):
    """The requested league does not exist in the stats table."""


class NotEnoughPlayersError(ScoutlineError, ValueError):
    """The pool has fewer players than requested."""


class UnreadableFileError(ScoutlineError, OSError):
    """An archive is truncated or corrupt."""


class RowMismatchError(ScoutlineError):
    """The rows of a rewritten table do not match its source."""


class NotConvergedError(ScoutlineError):
    """An iterative model did not converge within its tolerance."""
