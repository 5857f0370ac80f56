"""Shared rules of the annual-accounts returns: name patterns, header aliases,
keyword lists and default parameters.

Every operator takes these as overridable arguments; the values here are the
defaults that reproduce the standard reports.
"""

from __future__ import annotations

# Folders of the landing area, as listed in the file inventory.
LANDING_FOLDER = "/landing/"
RETURNS_FOLDER = LANDING_FOLDER + "returns/"
TEMPLATES_FOLDER = LANDING_FOLDER + "templates/"

# Data workbooks: a glob that selects candidates, and the anchored pattern every
# candidate must then match (sector word, financial year).
DATA_FILE_GLOB = r"^TAC_.*\.xlsx$"
DATA_FILE_PATTERN = r"^TAC_(Trusts|FTs)_(\d{4}-\d{2})\.xlsx$"
# Sector word in the file name -> sector value in the fact.
SECTOR_WORDS = {"Trusts": "Trust", "FTs": "FT"}
FT_FILE_PREFIX = "TAC_FTs_"
TEMPLATE_SUFFIX = ".xlsx"

# Normalised name of the sheet that holds all data rows of a data workbook.
ALL_DATA_SHEET = "alldata"
# Template form sheets: stripped, lower-cased name starts with this.
FORM_SHEET_PREFIX = "tac"

# Account code cells: 2-5 capitals, 3-4 digits, optional capital suffix.
CODE_PATTERN = r"^[A-Z]{2,5}[0-9]{3,4}[A-Z]?$"

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Header aliases, already normalised; for each target the first alias present wins.
DATA_ALIASES = {
    "org_name_raw": ["organisationname", "orgname", "providername", "organisation"],
    "WorkSheetName": ["worksheetname"],
    "TableID": ["tableid"],
    "MainCode": ["maincode"],
    "RowNumber": ["rownumber"],
    "SubCode": ["subcode"],
    "amount": ["valuenumber", "total", "amount", "valuenumeric", "value"],
}
DATA_REQUIRED = list(DATA_ALIASES)

MAPPING_ALIASES = {
    "TableID": ["tableid", "table"],
    "MainCode": ["maincode"],
    "SubCode": ["subcode"],
    "RowNumber": ["rownumber", "row", "rowno"],
    "line_label": ["description", "linedescription", "rowdescription", "narrative", "label", "name"],
}
MAPPING_REQUIRED = ["TableID", "MainCode", "SubCode", "RowNumber"]

# Keywords whose presence in a normalised sheet name marks a mapping sheet.
MAPPING_SHEET_KEYWORDS = ["mapping", "schedule", "lookup", "reference", "code"]

# Keywords counted in a normalised row to find a template header row.
HEADER_KEYWORDS = [
    "table", "tableid", "main", "maincode", "sub", "subcode", "row", "rownumber", "description",
]

# Line key of the form lines, and the blank curation columns people fill in.
LINE_KEY = ["TableID", "MainCode", "SubCode", "RowNumber"]
CURATION_COLUMNS = ["category_1", "category_2", "is_digital_data_it", "notes"]

# Default years and limits of the reports.
FIRST_FY = "2017-18"
LAST_FY = "2023-24"
LATEST_FY = "2023-24"
RECENT_FYS = ["2019-20", "2020-21", "2021-22", "2022-23", "2023-24"]
TOP_LINES_K = 750
TOP_UNMAPPED_K = 300
SAMPLE_N = 1000
SAMPLE_SEED = 0
NULL_WARN_PCT = 1.0

# Template mining: code column search window and minimum hits; header scan depth;
# Table ID marker text and scan depth.
CODE_SCAN_ROWS = 40
CODE_LOOKAHEAD = 14
CODE_MIN_HITS = 3
HEADER_SCAN_ROWS = 30
HEADER_MIN_SCORE = 3
HEADER_PREVIEW_CHARS = 160
TABLE_ID_MARKER = "table id"
TABLE_ID_SCAN_ROWS = 60

# Fixed sheet names used by the intangible-asset and operating-expense themes.
INTANGIBLES_SHEET = "TAC13 Intangibles"
OPEX_SHEET = "TAC08 Op Exp"

# Spend themes. "terms" are raw substrings of the lower-cased label (ORed);
# "sheet_equals" / "sheet_contains" test the sheet name case-sensitively.
# "combine" says how a sheet test and a label test join: "or" / "and".
THEMES = {
    "it": {
        "terms": ["it ", " it", "digital", "technology", "information", "computer",
                  "software", "hardware", "system"],
    },
    "consultancy": {
        "terms": ["consult", "advisory", "professional"],
    },
    "consultancy_wide": {
        "terms": ["consult", "advisory", "professional", "contractor", "outsourc"],
    },
    "intangibles": {
        "sheet_equals": INTANGIBLES_SHEET,
    },
    "intangibles_wide": {
        "sheet_equals": INTANGIBLES_SHEET,
        "terms": ["software", "licence", "license"],
        "combine": "or",
    },
    "capex": {
        "sheet_contains": ["PPE", "Intangible"],
        "terms": ["addition", "purchase", "acquisition"],
        "combine": "and",
    },
    "opex": {
        "sheet_equals": OPEX_SHEET,
        "terms": ["it", "consult", "professional"],
        "combine": "and",
    },
}
