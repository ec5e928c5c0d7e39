"""Build and parse the lake's partition paths and object keys."""

import re
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
)

from lotlake.functions.clock import format_iso

_ISO_SECOND = r"^(\d{4})-(\d\d)-(\d\d)T(\d\d):(\d\d):(\d\d).*"
_LANDED_FILENAME_PATTERN = r"(/snapshot_\d{8}T\d{6}Z)_z-?\d+\.json\z"


@dataclass(frozen=True)
class LakeLayout:
    """Configurable names for the bronze and silver layers, the feed directories and the envelope's record list."""

    bronze_level: str = "bronze"
    silver_level: str = "silver"
    lta_source: str = "lta"
    hdb_source: str = "hdb"
    list_key: str = "value"

    def __post_init__(self):
        if not all(re.fullmatch(r"[\w-]+", name) for name in astuple(self)):
            raise ValueError("names may hold only letters, digits, '_' and '-'")
        if self.lta_source in ("hdb", self.hdb_source) or self.hdb_source == "lta":
            raise ValueError("neither feed may have the other's name")

    def source_folder(self, source: str) -> str:
        """Return the ``lta`` or ``hdb`` snapshot directory, relative to the lake root."""
        return f"level={self.bronze_level}/source={getattr(self, f'{source}_source')}"

    @property
    def hour_pattern(self) -> str:
        """Regular expression for an hour partition path, with groups for source, year, month, day and hour."""
        return (
            f"^level={self.bronze_level}/source=({self.lta_source}|{self.hdb_source})"
            "/year=((?!0000)[0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/hour=([01][0-9]|2[0-3])(?=/)"
        )


def day_partition_path(day: date) -> str:
    """Return the zero-padded partition path for a date."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def day_partition_columns(day_col: str = "day") -> dict[str, Column]:
    """Return the partition columns a writer needs to produce the ``day_partition_path`` layout."""
    text = col(day_col).cast("string")
    return {
        "year": substring_index(text, "-", 1),
        "month": substring(text, -5, 2),
        "day": substring(text, -2, 2),
    }


def pad_two_digits(col_name: str) -> Column:
    """Format a number as a partition value, zero-padded to at least two digits."""
    text = col(col_name).cast("string")
    return when(col(col_name) < 10, concat(lit("0"), text)).otherwise(text)


def hour_partition_path(key: Column | str, layout: LakeLayout = LakeLayout()) -> Column:
    """Extract the bronze hour partition path from an object key, or return an empty string if there is none."""
    return regexp_extract(key, layout.hour_pattern, 0)


def parse_object_key(
    key: Column | str, layout: LakeLayout = LakeLayout()
) -> dict[str, Column]:
    """Parse ``source``, ``day`` and ``hour`` from a key. The day is null outside valid bronze hour partitions."""
    name, year, month, day, hour = (
        regexp_extract(key, layout.hour_pattern, group) for group in range(1, 6)
    )
    source = when(name == layout.lta_source, "lta").otherwise("hdb")
    return {
        "source": source,
        "day": concat_ws("-", year, month, day).try_cast("date"),
        "hour": hour.try_cast("int"),
    }


def build_snapshot_key(source: str, layout: LakeLayout) -> Column:
    """Build an object key from ``zone_id`` and ``snapshot_timestamp``, omitting colons for Hadoop compatibility."""
    path_template = "/year=$1/month=$2/day=$3/hour=$4/snapshot_$1$2$3T$4$5$6Z"
    slot_path = regexp_replace(
        format_iso("snapshot_timestamp"), _ISO_SECOND, path_template
    )
    return format_string(
        f"{layout.source_folder(source)}%s_z%d.json", slot_path, "zone_id"
    )


def strip_zone_suffix(key: Column | str) -> Column:
    """Strip the zone suffix from ``build_snapshot_key`` keys, so a slot's files can be sorted by zone number."""
    return regexp_replace(key, _LANDED_FILENAME_PATTERN, "$1")


def extract_zone_id(key: Column | str) -> Column:
    """Extract the zone ID from ``_z<zone>`` in the filename, defaulting to 0."""
    return coalesce(
        regexp_extract(key, r"_z(-?[0-9]+)[^/]*$", 1).try_cast("bigint"), lit(0)
    )
