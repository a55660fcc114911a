"""Parse Markdown checklists with unchecked items like ``- [ ] link | company | role``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, regexp_replace, split, when

from hirefunnel.functions.text import WHITESPACE_PATTERN, clean_text, is_blank

_FIELDS = ("jd_url", "company", "role")
_UNCHECKED_BOX_PATTERN = rf"\A{WHITESPACE_PATTERN}*+- \[ \] "


def drop_reason() -> Column:
    """Return the reason a line is dropped, or null for a valid unchecked item."""
    line = col("line_text")
    return (
        when(is_blank(line), "blank")
        .when(~line.rlike(_UNCHECKED_BOX_PATTERN), "not_item")
        .when(~line.rlike(r"\|[^|]*+\|"), "too_few_fields")
    )


def parse(checklist_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Extract the URL, company and role from each unchecked item, passing through ``extra_columns``."""
    items = checklist_lines.where(drop_reason().isNull()).withColumn(
        "fields", split(regexp_replace("line_text", _UNCHECKED_BOX_PATTERN, ""), r"\|")
    )
    return items.select(
        "file_id",
        "line_no",
        *[
            clean_text(get("fields", index)).alias(name)
            for index, name in enumerate(_FIELDS)
        ],
        *extra_columns,
    )
