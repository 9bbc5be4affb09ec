"""Wide provider frames, whose column names carry data, as long tables.

A statement frame has one column per period end, named by its date; a calendar
frame has one column per kind of event.  Such frames grow a column with every
new period that any ticker reports, so most cells are empty.  Columns are
reached by position, which lets their names be any text, and empty cells are
left out before a row is made of them.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.times import parse_iso_utc
from tickwise.functions.values import is_finite
from tickwise.operators.events import CALENDAR, earnings_events, numbered_agenda

# Starts the label of an event from a wide calendar; the name of its column follows.
WIDE_MARK = "📅 "
_DATE_NAME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?")


def period_of(name: str) -> dt.datetime | None:
    """The period end that a column name states, read as UTC; None if it is no date."""
    if not _DATE_NAME.fullmatch(name):
        return None
    try:
        return dt.datetime.fromisoformat(name).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def long_cells(frame: DataFrame, ids: list[str], usable, wanted=lambda name: True) -> DataFrame:
    """The cells of all columns but ``ids`` as rows: the ids, ``name`` (of the column) and ``value``.

    ``usable`` maps a cell to whether it gives a row; columns whose name is not
    ``wanted`` are not read.  All value columns must share one type.
    """
    names = frame.columns
    kept = [(place, name) for place, name in enumerate(names) if name not in ids and wanted(name)]
    columns = [f"c{place}" for place in range(len(names))]
    by_place = frame.toDF(*columns)
    id_columns = [F.col(columns[names.index(name)]).alias(name) for name in ids]
    if not kept:
        value_type = next((t for name, t in frame.dtypes if name not in ids), "string")
        return by_place.limit(0).select(*id_columns, F.lit("").alias("name"), F.lit(None).cast(value_type).alias("value"))
    cells = F.transform(
        F.array(*[F.col(columns[place]) for place, _ in kept]),
        lambda value, place: F.struct(place.alias("place"), value.alias("value")),
    )
    found = by_place.select(*id_columns, F.explode(F.filter(cells, lambda cell: usable(cell["value"]))).alias("_cell"))
    name = F.element_at(F.array(*[F.lit(name) for _, name in kept]), F.col("_cell.place") + 1)
    return found.select(*ids, name.alias("name"), F.col("_cell.value").alias("value"))


def statement_values(frame: DataFrame, statement: str) -> DataFrame:
    """Dated values of one wide statement frame with a row per (ticker, line_item).

    Columns named by a date (``yyyy-MM-dd``, alone or with ``HH:mm:ss``) are
    periods; others, such as 'TTM', are skipped.  NULL, NaN and infinite cells give
    no row.  Two columns that name one instant both keep their cells.
    """
    cells = long_cells(frame, ["ticker", "line_item"], is_finite, wanted=lambda name: period_of(name) is not None)
    return cells.select(
        "ticker",
        F.lit(statement).alias("statement"),
        "line_item",
        F.col("name").alias("period_header"),
        parse_iso_utc(F.col("name")).alias("period_end"),
        "value",
    )


def calendar_values(frame: DataFrame) -> DataFrame:
    """Events of a wide calendar frame: one for every dated cell of any column.

    The frame has ``ticker``, ``row_pos`` (the place of the row in the ticker's
    frame) and a text column per kind of event, which the label names.  Cells that
    are no dates, such as estimates, are skipped.
    """

    def dated(value: Column) -> Column:
        return parse_iso_utc(value).isNotNull()

    cells = long_cells(frame, ["ticker", "row_pos"], dated)
    return cells.select(
        "ticker",
        F.col("name").alias("cal_key"),
        "row_pos",
        parse_iso_utc(F.col("value")).alias("event_ts"),
        F.concat(F.lit(WIDE_MARK), F.col("name")).alias("event"),
        F.lit(CALENDAR).alias("source"),
    )


def wide_calendar_agenda(calendar: DataFrame, earnings: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Agenda of the next ``days`` from a wide calendar frame and earnings announcements.

    Events are de-duplicated and numbered like those of the keyed calendar; at
    equal times calendar events go by label.
    """
    order = F.struct(F.col("event").alias("label"), F.lit(0).cast("bigint").alias("pos"))
    dated = calendar_values(calendar).select(
        "ticker", "source", F.col("row_pos").cast("bigint").alias("pos"), "event_ts", F.lit("UTC").alias("tz"), "event", order.alias("_order")
    )
    order = F.struct(F.lit("").alias("label"), F.col("pos"))
    announced = earnings_events(earnings).select("ticker", "source", "pos", "event_ts", "tz", "event", order.alias("_order"))
    agenda = numbered_agenda(dated.unionByName(announced), as_of, days)
    return agenda.select("ticker", "seq", "event_ts", "event_date", "event", "source")
