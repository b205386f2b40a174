"""Column expressions used across operators: time arithmetic and value rules."""

from anchorage.functions.time import (bucket_id, elapsed, elapsed_us, rounded_elapsed,
                                      shift_time)
from anchorage.functions.values import (capped,
                                        prefer_source, safe_divide)

__all__ = [
    "bucket_id", "elapsed", "elapsed_us", "rounded_elapsed", "shift_time",
    "capped", "prefer_source",
    "safe_divide",
]
