"""The pipeline from raw input to episodes, as three individually replaceable stages."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame

from fleet_alarms.model import TrackingRules
from fleet_alarms.operators.decode import decode_alarm_lines
from fleet_alarms.operators.records import extract_alarms
from fleet_alarms.operators.updates import build_updates

Stage = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PipelineStages:
    """The decode, extract and track stages. The defaults convert raw JSON lines to the change log.

    Attributes:
        decode: Parses `vin`, `ts` and `veh_odo` from each input row, and preserves `seq` and
            `received_ts` if present. Use `decode_lines` here if the `extract` stage reads more
            than the active flags.
        extract: Keeps the rows with active alarms and lists those alarms in an `alarms` map.
        track: Converts those rows to episodes or updates.
    """

    decode: Stage = decode_alarm_lines
    extract: Stage = extract_alarms
    track: Stage = build_updates

    @classmethod
    def under(
        cls, rules: TrackingRules, track: Callable[..., DataFrame] = build_updates
    ) -> Self:
        """Create the default stages with custom rules. `track` must accept a `rules` keyword argument."""
        return cls(
            extract=partial(extract_alarms, rules=rules),
            track=partial(track, rules=rules),
        )

    def __call__(self, raw_df: DataFrame) -> DataFrame:
        return (
            raw_df.transform(self.decode).transform(self.extract).transform(self.track)
        )
