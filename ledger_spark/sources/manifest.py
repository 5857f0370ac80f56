"""File and sheet inventories of the landing area.

Workbook files are listed in a ``return_files`` table (file_id, path, file_name,
...) and their sheets in a ``sheet_list`` table (file_id, sheet_index,
sheet_name, ...). These operators pick the files and sheets each job reads.
Both tables hold one row per file or sheet, so every result here is small and
bounded by the number of workbooks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledger_spark import config
from ledger_spark.functions.text import norm, strip


def _folder(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def in_folder(folder: str, path: str = "path"):
    """True for paths that lie directly in ``folder``, not below it."""
    return F.regexp_extract(F.col(path), r"^(.*/)[^/]*$", 1) == F.lit(_folder(folder))


def under_folder(folder: str, path: str = "path"):
    """True for paths anywhere below ``folder``."""
    return F.col(path).startswith(_folder(folder))


def unique_sheets(sheets: DataFrame) -> DataFrame:
    """One row per (file_id, sheet_index); repeated listings of a sheet are copies."""
    return sheets.dropDuplicates(["file_id", "sheet_index"])


def data_file_name_parts(pattern: str = config.DATA_FILE_PATTERN) -> list[Column]:
    """``sector`` and ``fy`` of a data workbook's ``file_name``, and ``valid``: whether it follows the pattern."""
    word = F.regexp_extract("file_name", pattern, 1)
    sector = F.lit(None).cast("string")
    for w, s in config.SECTOR_WORDS.items():
        sector = F.when(word == w, s).otherwise(sector)
    valid = F.coalesce(F.col("file_name").rlike(pattern), F.lit(False))
    return [F.when(valid, sector).alias("sector"),
            F.when(valid, F.regexp_extract("file_name", pattern, 2)).alias("fy"), valid.alias("valid")]


def data_file_candidates(files: DataFrame, folder: str = config.RETURNS_FOLDER,
                         glob: str = config.DATA_FILE_GLOB,
                         pattern: str = config.DATA_FILE_PATTERN) -> DataFrame:
    """Files directly in ``folder`` whose name matches ``glob``, parsed by ``pattern``.

    Columns: file_id, file_name, sector, fy, valid. ``valid`` is false for a
    globbed name that breaks the anchored pattern; its sector and fy are NULL.
    """
    return (
        files.filter(in_folder(folder) & F.col("file_name").rlike(glob))
        .select("file_id", "file_name", *data_file_name_parts(pattern))
    )


def check_data_files(candidates: DataFrame) -> int:
    """Raise on an empty folder or a malformed globbed name; return the file count."""
    row = candidates.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(~F.col("valid"), F.col("file_name"))).alias("bad"),
    ).collect()[0]
    if row["n"] == 0:
        raise ValueError("no data workbook found in the folder")
    if row["bad"] is not None:
        raise ValueError(f"data workbook name does not match the pattern: {row['bad']}")
    return row["n"]


def workbook_manifest(files: DataFrame, folder: str = config.RETURNS_FOLDER,
                      check: bool = True) -> DataFrame:
    """Data workbooks with sector and financial year from the file name.

    Fails on an empty folder or a malformed name when ``check`` is set.
    """
    cand = data_file_candidates(files, folder)
    if check:
        check_data_files(cand)
    return cand.select("file_id", "file_name", "sector", "fy")


def fy_from_loose_name(name):
    """Financial year from a loosely written file name, first matching rule wins.

    Two full years ('2020-2021', '2020-to-2021') give the year starting in the
    first; 'YYYY-YY' gives itself; six digits 'YYYYYY' give 'YYYY-YY'; four
    digits 'AABB' give '20AA-BB'; anything else is 'unknown'.
    """
    c = F.col(name) if isinstance(name, str) else name
    two_years = r"(?<!\d)(\d{4})-(?:to-)?(\d{4})(?!\d)"
    fy = r"(?<!\d)(\d{4}-\d{2})(?!\d)"
    six = r"(?<!\d)(\d{4})(\d{2})(?!\d)"
    four = r"(?<!\d)(\d{2})(\d{2})(?!\d)"
    y1 = F.regexp_extract(c, two_years, 1)
    y2 = F.regexp_extract(c, two_years, 2)
    return (
        F.when(c.rlike(two_years), F.concat(y1, F.lit("-"), F.substring(y2, 3, 2)))
        .when(c.rlike(fy), F.regexp_extract(c, fy, 1))
        .when(c.rlike(six), F.concat(F.regexp_extract(c, six, 1), F.lit("-"), F.regexp_extract(c, six, 2)))
        .when(c.rlike(four), F.concat(F.lit("20"), F.regexp_extract(c, four, 1), F.lit("-"),
                                      F.regexp_extract(c, four, 2)))
        .otherwise(F.lit("unknown"))
    )


def template_manifest(files: DataFrame, folder: str = config.TEMPLATES_FOLDER) -> DataFrame:
    """Template workbooks below ``folder`` with the year inferred from the name."""
    return files.filter(under_folder(folder) & F.col("file_name").endswith(config.TEMPLATE_SUFFIX)).select(
        "file_id", "file_name", fy_from_loose_name("file_name").alias("fy")
    )


def sheet_catalog(files: DataFrame, sheets: DataFrame) -> DataFrame:
    """Every sheet of every file in workbook order; unreadable files get an error row.

    A file with no listed sheet is unreadable: one row with NULL sheet, count 0
    and error 'unreadable'. The catalogue never stops on a bad file.
    """
    s = unique_sheets(sheets).select("file_id", "sheet_index", "sheet_name")
    counts = s.groupBy("file_id").agg(F.count(F.lit(1)).cast("int").alias("sheet_count"))
    f = files.select("file_id", "file_name").dropDuplicates(["file_id"])
    return (
        f.join(s, "file_id", "left")
        .join(counts, "file_id", "left")
        .select(
            "file_id", "file_name", "sheet_index", "sheet_name",
            F.coalesce("sheet_count", F.lit(0)).alias("sheet_count"),
            F.when(F.col("sheet_index").isNull(), F.lit("unreadable")).alias("error"),
        )
    )


def name_is(name: str) -> Column:
    """Sheet rule: the raw sheet name equals ``name``."""
    return F.col("sheet_name") == name


def name_contains_all(words) -> Column:
    """Sheet rule: the lower-cased sheet name contains every word of ``words``."""
    low = F.lower(F.col("sheet_name"))
    cond = F.lit(True)
    for w in words:
        cond = cond & low.contains(w.lower())
    return cond


def norm_name_is(target: str) -> Column:
    """Sheet rule: the normalised sheet name equals ``target``."""
    return norm("sheet_name") == target


def stripped_name_starts(prefix: str) -> Column:
    """Sheet rule: the stripped, lower-cased sheet name starts with ``prefix``."""
    return F.lower(strip("sheet_name")).startswith(prefix)


def pick_sheets(sheets: DataFrame, rule: Column, first: bool = True) -> DataFrame:
    """Sheets (file_id, sheet_index, sheet_name) that satisfy ``rule``.

    With ``first`` only each file's lowest-index match is kept; files without
    a match have no row (an anti join against the files lists them). One
    grouped aggregate over the sheet list, so it runs over any number of files.
    """
    s = sheets.filter(rule).select("file_id", "sheet_index", "sheet_name")
    if not first:
        return unique_sheets(s)
    # Repeated listings of a sheet are copies, so the minimum needs no de-duplication.
    return (s.groupBy("file_id").agg(F.min(F.struct("sheet_index", "sheet_name")).alias("s"))
            .select("file_id", "s.sheet_index", "s.sheet_name"))


def select_data_sheets(manifest: DataFrame, sheets: DataFrame,
                       target: str = config.ALL_DATA_SHEET) -> DataFrame:
    """Each data workbook's lowest-index sheet whose normalised name is ``target``.

    Columns: file_id, file_name, sheet_index, sheet_name, found. Files without
    such a sheet keep one row with NULL sheet and found false.
    """
    picked = pick_sheets(sheets, norm_name_is(target))
    return manifest.select("file_id", "file_name").join(picked, "file_id", "left").select(
        "file_id", "file_name", "sheet_index", "sheet_name",
        F.col("sheet_index").isNotNull().alias("found"),
    )


def template_form_sheets(templates: DataFrame, sheets: DataFrame,
                         prefix: str = config.FORM_SHEET_PREFIX) -> DataFrame:
    """Template sheets holding code forms: stripped, lower-cased name starts with ``prefix``."""
    forms = pick_sheets(sheets, stripped_name_starts(prefix), first=False)
    return forms.join(templates.select("file_id"), "file_id", "left_semi")


def best_mapping_sheet(manifest: DataFrame, sheets: DataFrame,
                       keywords=tuple(config.MAPPING_SHEET_KEYWORDS),
                       file_prefix: str = config.FT_FILE_PREFIX, check: bool = True) -> DataFrame:
    """Each foundation-trust data workbook's sheet with the best keyword score.

    Score = how many keywords occur in the normalised sheet name. Ties go to the
    greatest raw sheet name. A file whose best score is 0 fails the job.
    """
    n = norm("sheet_name")
    score = sum((n.contains(k).cast("int") for k in keywords), F.lit(0))
    files = manifest.filter(F.col("file_name").startswith(file_prefix)).select("file_id")
    best = (
        unique_sheets(sheets)
        .join(files, "file_id", "left_semi")
        .select("file_id", "sheet_index", "sheet_name", score.alias("score"))
        .groupBy("file_id")
        .agg(F.max(F.struct("score", "sheet_name", "sheet_index")).alias("b"))
        .select("file_id", "b.sheet_index", "b.sheet_name", "b.score")
    )
    out = files.join(best, "file_id", "left").select(
        "file_id", "sheet_index", "sheet_name", F.coalesce("score", F.lit(0)).alias("score")
    )
    if check:
        bad = out.filter(F.col("score") <= 0).select("file_id").limit(1).collect()
        if bad:
            raise ValueError(f"workbook {bad[0]['file_id']} has no sheet that looks like a mapping sheet")
    return out
