"""The genre report chart as an SVG image, drawn from the ten-row table."""

from __future__ import annotations

from html import escape

from pyspark.sql import SparkSession

BAR_HEIGHT = 28
LABEL_WIDTH = 180
PLOT_WIDTH = 520
MARGIN = 40


def bar_chart_svg(rows, title: str | None = None) -> str:
    """Horizontal bar chart of (label, value) pairs, drawn top to bottom."""
    rows = list(rows)
    title = title or f"The {len(rows)} genres with the most catalog entries"
    peak = max((v for _, v in rows), default=0) or 1
    height = MARGIN * 2 + BAR_HEIGHT * len(rows) + 30
    width = LABEL_WIDTH + PLOT_WIDTH + MARGIN * 2
    out = [f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height}" '
           f'font-family="sans-serif" font-size="12">',
           f'<rect width="{width}" height="{height}" fill="white"/>',
           f'<text x="{width / 2}" y="{MARGIN / 2 + 6}" text-anchor="middle" '
           f'font-size="16">{escape(title)}</text>']
    for i, (label, value) in enumerate(rows):
        y = MARGIN + i * BAR_HEIGHT
        w = PLOT_WIDTH * value / peak
        out.append(f'<text x="{MARGIN + LABEL_WIDTH - 6}" y="{y + BAR_HEIGHT * 0.65}" '
                   f'text-anchor="end">{escape(str(label))}</text>')
        out.append(f'<rect x="{MARGIN + LABEL_WIDTH}" y="{y + 3}" width="{w:.1f}" '
                   f'height="{BAR_HEIGHT - 6}" fill="#4c78a8"/>')
        out.append(f'<text x="{MARGIN + LABEL_WIDTH + w + 4:.1f}" y="{y + BAR_HEIGHT * 0.65}">'
                   f'{value}</text>')
    axis_y = MARGIN + BAR_HEIGHT * len(rows) + 20
    out.append(f'<text x="{MARGIN + LABEL_WIDTH + PLOT_WIDTH / 2}" y="{axis_y}" '
               f'text-anchor="middle">Catalog entries</text>')
    out.append("</svg>")
    return "\n".join(out)


def write_text_file(spark: SparkSession, path: str, text: str) -> str:
    """Write one small text document to `path`, on the file system that Spark uses for it."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    return path
