"""Deterministic pseudorandom values derived from a row's key and a seed.

Unlike ``rand``, they are stable across repartitioning and task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, get, lit, md5, regexp_replace, substring

_UUID_GROUPS = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
_VERSION_4_UUID = "$1-$2-4$3-8$4-$5"


@dataclass(frozen=True)
class RowRandom:
    """Per-row generator seeded by ``key``. Different ``field`` names give independent values."""

    key: Column
    seed: int = 0

    def _digest(self, field: str) -> Column:
        return md5(concat(lit(f"{self.seed}:{field}:"), self.key.cast("string")))

    def integer(self, field: str, min_value: int, max_value: int) -> Column:
        """Generate a uniform integer from ``min_value`` to ``max_value``, inclusive."""
        bits = conv(substring(self._digest(field), 1, 15), 16, 10).cast("long")
        return bits % (max_value - min_value + 1) + min_value

    def choice(self, field: str, options: Sequence[str]) -> Column:
        """Select one of ``options`` with equal probability."""
        return get(
            lit(list(options)), self.integer(field, 0, len(options) - 1).cast("int")
        )

    def uuid(self, field: str) -> Column:
        """Generate a string in UUID version 4 format."""
        return regexp_replace(self._digest(field), _UUID_GROUPS, _VERSION_4_UUID)
