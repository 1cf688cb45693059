"""Shared fragments of the DuckDB reference SQL used to check the jobs.

DuckDB reads the same tables as views under their own names; the fragments restate the
cleaning rules in SQL so each job can be compared with an independent formulation.
"""

# Unicode White_Space as a regex class (same set as the Spark side).
WS = "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
URI = "^(?:([A-Za-z][A-Za-z0-9+.\\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\\?([^#]*))?"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def fold_full(x: str) -> str:
    return f"strip_accents(lower({trim_ws(x)}))"


def fold_padded(x: str) -> str:
    return f"(' ' || translate(lower({x}), 'áéíóúüñ', 'aeiouun') || ' ')"


def name_key(x: str) -> str:
    return f"regexp_replace({fold_full(x)}, '{WS}+', ' ', 'g')"


def canonical(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE "
        f"regexp_extract({x}, '{URI}', 1) || '://' || regexp_extract({x}, '{URI}', 2) || "
        f"regexp_replace(regexp_extract({x}, '{URI}', 3), ';[^/]*$', '') || "
        f"CASE WHEN regexp_extract({x}, '{URI}', 4) <> '' "
        f"THEN '?' || regexp_extract({x}, '{URI}', 4) ELSE '' END END"
    )


def product_id(x: str) -> str:
    return (
        f"coalesce(nullif(regexp_extract({x}, '/product/([0-9]+)/', 1), ''), {canonical(x)})"
    )


def digits(x: str) -> str:
    return f"try_cast(nullif(regexp_replace({x}, '[^0-9]', '', 'g'), '') AS BIGINT)"


def price_num(x: str) -> str:
    return f"nullif({digits(x)}, 0)"


def first_int(x: str) -> str:
    return f"try_cast(nullif(regexp_extract({x}, '[0-9]+', 0), '') AS INTEGER)"


def has(field: str) -> str:
    return f"list_contains(present, '{field}')"


# Distinct observations with key, category and reject reason.
KEYED_OFFERS = f"""
keyed AS (
  SELECT *,
    {canonical('enlace')} AS enlace_normalized,
    {product_id('enlace')} AS product_id,
    CASE WHEN {has('categoria')} THEN categoria ELSE 'otros' END AS cat,
    CASE WHEN enlace IS NULL THEN 'null_link'
         WHEN {has('categoria')} AND categoria IS NULL THEN 'null_category' END AS reject
  FROM (SELECT DISTINCT ON (seq) * FROM scraped_offers ORDER BY seq)
)"""

# Valid observations: distinct seq, not rejected, with key.
VALID = KEYED_OFFERS + ",\nvalid AS (SELECT * FROM keyed WHERE reject IS NULL)"

# Priced valid observations as used by the price analytics.
PRICED = VALID + f""",
priced AS (SELECT *, {price_num('precio')} AS price FROM valid WHERE {price_num('precio')} IS NOT NULL)"""
