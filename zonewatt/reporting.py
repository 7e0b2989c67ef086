"""Job logging helpers built on the standard ``logging`` module."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("zonewatt")

PREVIEW_ROWS = 10


def log_row_preview(title: str, df: DataFrame, level: int = logging.WARNING) -> None:
    """Log a DataFrame's row count and first few rows; log nothing if it is empty."""
    if not log.isEnabledFor(level):
        return
    preview = df.limit(PREVIEW_ROWS).collect()
    if preview:
        row_count = df.count() if len(preview) == PREVIEW_ROWS else len(preview)
        preview_text = "; ".join(" ".join(map(repr, row)) for row in preview)
        log.log(
            level,
            "%s (%d): %s%s",
            title,
            row_count,
            preview_text,
            " ..." * (row_count > len(preview)),
        )
