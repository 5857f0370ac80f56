"""Theme predicates over a code list: label keywords and sheet-name tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_spark import config


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def label_contains_any(terms, label: str = "subcode_label") -> Column:
    """Lower-cased label contains any of the raw substrings; NULL labels never match."""
    low = F.lower(F.col(label))
    return F.coalesce(_any([low.contains(t) for t in terms]), F.lit(False))


def theme_predicate(theme, label: str = "subcode_label", sheet: str = "WorkSheetName") -> Column:
    """Boolean column for a theme name of ``config.THEMES`` or a theme dict."""
    spec = config.THEMES[theme] if isinstance(theme, str) else theme
    sheet_conds = []
    if "sheet_equals" in spec:
        sheet_conds.append(F.col(sheet) == spec["sheet_equals"])
    if "sheet_contains" in spec:
        sheet_conds.extend(F.col(sheet).contains(s) for s in spec["sheet_contains"])
    sheet_test = F.coalesce(_any(sheet_conds), F.lit(False)) if sheet_conds else None
    label_test = label_contains_any(spec["terms"], label) if spec.get("terms") else None
    if sheet_test is None:
        return label_test
    if label_test is None:
        return sheet_test
    if spec.get("combine", "and") == "or":
        return sheet_test | label_test
    return sheet_test & label_test
