"""Base class for reports."""

from typing import ClassVar

from pyspark.sql import DataFrame


class Report:
    """A set of tables built from shared inputs. Each table is an attribute, built lazily on first access."""

    TABLES: ClassVar[tuple[str, ...]]

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables in the report, keyed by name."""
        return {name: getattr(self, name) for name in self.TABLES}
