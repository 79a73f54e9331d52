"""Spark ML pipeline stages wrapping feature operators.

``RollingBattingAverage`` is the trailing batting average as a reusable,
persistable transform stage: it takes batter lines that already carry their
game time and returns one row per batter and game.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from dugout.operators.baseball import rolling_average_from_lines


class RollingBattingAverage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Trailing ``days``-day batting average per batter and game.

    Input columns: ``batter``, ``game_id``, ``local_date``, ``Hit`` and
    ``atBat`` (one row per batter line).  Lines without at-bats or game time
    are ignored.  With ``floorToMidnight`` the frame starts at midnight of
    the day ``days`` days earlier; otherwise exactly ``days`` days earlier.
    Output: ``batter``, ``game_id``, ``local_date``, ``BA`` sorted by batter
    and game time.
    """

    days = Param(Params._dummy(), "days", "length of the trailing frame in days",
                 typeConverter=TypeConverters.toInt)
    floorToMidnight = Param(Params._dummy(), "floorToMidnight", "start the frame at midnight",
                            typeConverter=TypeConverters.toBoolean)

    def __init__(self, days: int = 100, floorToMidnight: bool = True):
        super().__init__()
        self._setDefault(days=100, floorToMidnight=True)
        self._set(days=days, floorToMidnight=floorToMidnight)

    def setParams(self, days: int = 100, floorToMidnight: bool = True) -> "RollingBattingAverage":
        return self._set(days=days, floorToMidnight=floorToMidnight)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = rolling_average_from_lines(dataset, self.getOrDefault(self.days),
                                         self.getOrDefault(self.floorToMidnight))
        return out.orderBy("batter", "local_date", "game_id")
