"""Write Markdown reports. Each run adds a numbered version and leaves earlier ones unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailwatch.sources.files import Folder


def save_report(spark: SparkSession, path: str, text: str) -> str:
    """Save a short report as the next ``report-<number>.md``, and return its path."""
    folder = Folder(spark, path)
    report_name = _next_report_name(folder)
    folder.create_text(report_name, text)
    return folder / report_name


def write_sections(sections_df: DataFrame, path: str) -> str:
    """Write the ``markdown`` column as the next report version, and return its path.

    The output is a directory whose part files, read in order, make up the sorted report.
    """
    folder = Folder(sections_df.sparkSession, path)
    report_path = folder / _next_report_name(folder)
    sections_df.select("markdown").orderBy("markdown").write.text(report_path)
    return report_path


def _next_report_name(folder: Folder) -> str:
    latest_name = folder.last_name("report-" + "[0-9]" * 6 + ".md") or "report-0.md"
    return f"report-{int(latest_name.removeprefix('report-').removesuffix('.md')) + 1:06d}.md"
