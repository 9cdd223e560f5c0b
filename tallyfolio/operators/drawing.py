"""SVG return charts, rendered with Spark string functions so that all accounts are processed in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    datediff,
    format_string,
    greatest,
    least,
    lit,
    replace,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from tallyfolio.functions.dates import month_starts
from tallyfolio.functions.numbers import zero_if_null

WIDTH, HEIGHT, MARGIN = 1200, 600, 70

# Number of intervals between the horizontal gridlines.
Y_AXIS_INTERVALS = 4

# Minimum and maximum marker radius. Marker area grows with the purchase's percentage of the portfolio.
MARKER_RADII = (4.0, 14.0)

_CURVE_STYLE = 'fill="none" stroke="#2a6fbb" stroke-width="2"'
_MARKER_STYLE = 'fill="#d6402f" stroke="white" stroke-width="2"'
_SVG_OPEN_TAG = f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 {WIDTH} {HEIGHT}" font-family="sans-serif">'
_BACKGROUND = f'<rect width="{WIDTH}" height="{HEIGHT}" fill="white"/>'
_TITLE = f'<text x="{MARGIN}" y="40" font-size="20">Return of account %s</text>'
_LEGEND = (
    f'<g transform="translate({WIDTH - MARGIN - 420} 36)" font-size="13">'
    f'<path d="M0 0h20" {_CURVE_STYLE}/><text x="26" y="4">Return</text>'
    f'<circle cx="100" r="6" {_MARKER_STYLE}/><text x="112" y="4">Purchases, sized by share of the portfolio</text></g>'
)
_MONTH_GRIDLINE = (
    f'<g transform="translate(%.1f {HEIGHT - MARGIN})"><path d="M0 0v{2 * MARGIN - HEIGHT}" stroke="#e4e4e4"/>'
    '<text y="16" font-size="12" text-anchor="end" transform="rotate(-40)">%s</text></g>'
)
_PROFIT_GRIDLINE = (
    f'<g transform="translate({MARGIN} %.1f)"><path d="M0 0h{WIDTH - 2 * MARGIN}" stroke="#e4e4e4"/>'
    '<text x="-8" y="4" font-size="12" text-anchor="end">%.1f%%</text></g>'
)
_ZERO_LINE = (
    f'<path d="M{MARGIN} %.1fH{WIDTH - MARGIN}" stroke="#444" stroke-dasharray="6 4"/>'
)
_CURVE = f'<polyline points="%s" {_CURVE_STYLE}/>'
_MARKER = f'<circle cx="%.1f" cy="%.1f" r="%.1f" {_MARKER_STYLE}><title>%s: bought%s</title></circle>'


def return_charts(curve: DataFrame, markers: DataFrame) -> DataFrame:
    """Render an ``svg`` chart of each account's return curve and purchase markers, with one point per day.

    Every purchase day gets a marker. It uses the minimum radius if the invested cash is not positive, and is
    placed on the zero line if the return is null.
    """
    flagged_markers = markers.select(
        "account", "date", "marker_size", lit(True).alias("is_marked")
    )
    daily_points = curve.join(flagged_markers, ["account", "date"], "left")
    point = struct("date", "profit", "marker_size", "is_marked")
    # The y-axis always includes 0 and spans at least one percent.
    chart_data = daily_points.groupBy("account").agg(
        sort_array(collect_list(point)).alias("points"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        least(F.min("profit"), lit(0.0)).alias("lowest"),
        greatest(F.max("profit"), lit(1.0)).alias("highest"),
    )
    escaped_account = replace(
        replace("account", lit("&"), lit("&amp;")), lit("<"), lit("&lt;")
    )
    svg_parts = [
        lit(_SVG_OPEN_TAG + _BACKGROUND + _LEGEND),
        format_string(_TITLE, escaped_account),
        *_render_grid(),
        _render_markers(),
        _line(),
    ]
    return chart_data.select(
        "account", concat_ws("", *svg_parts, lit("</svg>")).alias("svg")
    )


def _x(day: Column) -> Column:
    elapsed_fraction = datediff(day, "first_day") / greatest(
        datediff("last_day", "first_day"), lit(1)
    )
    return MARGIN + elapsed_fraction * (WIDTH - 2 * MARGIN)


def _y_coordinate(profit: Column) -> Column:
    fraction_from_top = (col("highest") - profit) / (col("highest") - col("lowest"))
    return MARGIN + fraction_from_top * (HEIGHT - 2 * MARGIN)


def _render_grid() -> list[Column]:
    months = F.filter(
        month_starts("first_day", "last_day"), lambda month: month >= col("first_day")
    )
    y_ticks = [
        col("lowest") + (col("highest") - col("lowest")) * i / Y_AXIS_INTERVALS
        for i in range(Y_AXIS_INTERVALS + 1)
    ]
    return [
        transform(
            months,
            lambda month: format_string(
                _MONTH_GRIDLINE, _x(month), month.cast("string").substr(1, 7)
            ),
        ),
        *[
            format_string(_PROFIT_GRIDLINE, _y_coordinate(tick), tick)
            for tick in y_ticks
        ],
        format_string(_ZERO_LINE, _y_coordinate(lit(0.0))),
    ]


def _line() -> Column:
    valid_points = F.filter("points", lambda point: point["profit"].isNotNull())
    vertices = transform(
        valid_points,
        lambda point: format_string(
            "%.1f,%.1f", _x(point["date"]), _y_coordinate(point["profit"])
        ),
    )
    return format_string(_CURVE, concat_ws(" ", vertices))


def _render_markers() -> Column:
    def render_marker(point: Column) -> Column:
        min_radius, max_radius = (lit(radius) for radius in MARKER_RADII)
        day, size = point["date"], point["marker_size"]
        radius = least(min_radius + sqrt(greatest(size, lit(0.0))) / 2, max_radius)
        share_label = when(size > 0, format_string(" %.1f%%", size)).otherwise("")
        return format_string(
            _MARKER,
            _x(day),
            _y_coordinate(zero_if_null(point["profit"])),
            radius,
            day.cast("string"),
            share_label,
        )

    return transform(
        F.filter("points", lambda point: point["is_marked"]), render_marker
    )
