"""Jobs over saved listing pages: ingest checks, cards, anchors, pagination and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions import html as H
from vitrina.functions import links, money, text
from vitrina.operators import cards as ca
from vitrina.operators import marketplace as mp
from vitrina.plans import sqlparts as q
from vitrina.sources.storage import run_folder
from vitrina.sources.tables import read_table

PAGE_KEY = ["run_id", "seed_id", "page_no"]
# Tries a page gets: the first request plus two retries.
MAX_ATTEMPTS = 3
# Image host of the marketplace store.
LLANOS_IMAGE_HOST = "media.llanos-retail.example"
# Seller named when a marketplace card names none.
LLANOS_DEFAULT_SELLER = "Llanos"
# Seed tables are small configuration; they are broadcast only below this many rows.
MAX_BROADCAST_SEEDS = 100000


def pages(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "listing_pages")


def is_bad(html: Column) -> Column:
    """Unusable page: html null, empty or white space, or cut short (no '</html>')."""
    blank = text.strip_ws(html) == ""
    return html.isNull() | blank | ~F.lower(html).contains("</html>")


# Most superseded page copies dropped through a broadcast anti join; beyond it, a shuffle join.
MAX_BROADCAST_SUPERSEDED = 1_000_000


def superseded_copies(p: DataFrame) -> DataFrame:
    """``page_id`` of every good page of which ``p`` holds a newer good copy.

    Copies are ranked on a narrow projection (key, time, id), so page html is never shuffled.
    The ids are written once, and broadcast when they are at most ``MAX_BROADCAST_SUPERSEDED``.
    """
    spark = p.sparkSession
    narrow = p.select("page_id", *PAGE_KEY, "scraped_at", is_bad(F.col("html")).alias("__bad")).where(~F.col("__bad"))
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("scraped_at").desc(), F.col("page_id").desc())
    out = run_folder(spark, "superseded_pages")
    narrow.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") > 1).select("page_id") \
        .write.mode("errorifexists").parquet(out)
    ids = spark.read.schema("page_id bigint").parquet(out)
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_SUPERSEDED else ids


def kept_pages(p: DataFrame) -> DataFrame:
    """The newest good copy of each crawled page in ``p``."""
    return p.where(~is_bad(F.col("html"))).join(superseded_copies(p), "page_id", "left_anti")


def pages_by_status(p: DataFrame) -> DataFrame:
    """``p`` with status 'kept', 'superseded' or 'bad', joined by id to the superseded copies."""
    old = superseded_copies(p).withColumn("__old", F.lit(True))
    status = F.when(is_bad(F.col("html")), F.lit("bad")).when(F.col("__old"), F.lit("superseded")).otherwise(F.lit("kept"))
    return p.join(old, "page_id", "left").withColumn("status", status).drop("__old")


def page_ingest_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Load pages with the fixed schema, quarantine bad pages, keep one good copy per page.

    Each page is written once, under the run folder: ``status=kept`` holds the kept pages,
    ``status=bad`` is the quarantine.
    """
    out = f"{run_folder(spark, 'page_ingest_validate')}/pages"
    pages_by_status(pages(spark, tables)).write.mode("errorifexists").partitionBy("status").parquet(out)
    return spark.read.parquet(out).select("page_id", "run_id", "seed_id", "page_no", "status")


def _bad_sql(h: str = "html") -> str:
    return f"({h} IS NULL OR {q.trim_ws(h)} = '' OR NOT contains(lower({h}), '</html>'))"


PAGE_INGEST_VALIDATE_SQL = f"""
WITH p AS (SELECT *, {_bad_sql()} AS bad FROM listing_pages)
SELECT page_id, run_id, seed_id, page_no,
  CASE WHEN bad THEN 'bad'
       WHEN row_number() OVER (PARTITION BY run_id, seed_id, page_no, bad ORDER BY scraped_at DESC, page_id DESC) = 1 THEN 'kept'
       ELSE 'superseded' END AS status
FROM p"""


def card_counts(p: DataFrame) -> DataFrame:
    return p.select(
        "page_id", "store", "origin_category", "page_no", "run_id", "seed_id", "scraped_at",
        F.when(F.col("html").isNull(), F.lit(0)).otherwise(
            F.size(ca.card_chunks(F.col("store"), F.col("html")))
        ).cast("bigint").alias("cards"),
    )


def cards_per_page(spark: SparkSession, tables: str) -> DataFrame:
    """Product cards on each saved page with the store's card container."""
    return card_counts(pages(spark, tables)).select("page_id", "store", "origin_category", "page_no", "cards")


CARDS_PER_PAGE_SQL = """
WITH p AS (SELECT page_id, store, origin_category, page_no, coalesce(html, '') AS h FROM listing_pages),
c AS (SELECT *,
  CASE store
    WHEN 'Norte' THEN len(regexp_extract_all(h, '<li class="ais-InfiniteHits-item"'))
    WHEN 'Sabana' THEN len(regexp_extract_all(h, '<article\\b'))
    WHEN 'Andes' THEN len(regexp_extract_all(h, '<[a-zA-Z][a-zA-Z0-9]*\\b[^>]*\\bclass="(?:[^"]*\\s)?productBox(?:\\s[^"]*)?"'))
    WHEN 'Caribe' THEN len(regexp_extract_all(regexp_extract(h, '(?s)<ul\\b[^>]*\\bclass="[^"]*listado-productos[^"]*"[^>]*>(.*?)(?:</ul>|$)', 1), '<li\\b'))
    WHEN 'Llanos' THEN len(regexp_extract_all(h, '<a\\b[^>]*data-pod="catalyst-pod"'))
  END AS n,
  list_filter(regexp_extract_all(h, '(?s)(<div\\b[^>]*\\bclass="(?:[^"]*\\s)?e-loop-item(?:\\s[^"]*)?"[^>]*>.*?(?:</div>|$))', 1), lambda x: regexp_matches(x, '<a\\b[^>]*\\shref="[^"]*/producto/')) AS a1,
  list_filter(regexp_extract_all(h, '(?s)(<div\\b[^>]*\\bclass="[^"]*e-loop-item[^"]*"[^>]*>.*?(?:</div>|$))', 1), lambda x: regexp_matches(x, '<a\\b[^>]*\\shref="[^"]*/producto/')) AS a2,
  list_filter(regexp_extract_all(h, '(?s)(<div\\b[^>]*\\bclass="([^"]*)"[^>]*>.*?(?:</div>|$))', 1), lambda x: regexp_matches(regexp_extract(x, 'class="([^"]*)"', 1), '(^|\\s)e-con(\\s|$)') AND regexp_matches(regexp_extract(x, 'class="([^"]*)"', 1), '(^|\\s)e-child(\\s|$)')) AS a3_all,
  len(regexp_extract_all(h, '(?s)(<div\\b[^>]*\\bclass="(?:[^"]*\\s)?e-loop-item(?:\\s[^"]*)?")', 1)) AS c1,
  len(regexp_extract_all(h, '(?s)(<div\\b[^>]*\\bclass="[^"]*e-loop-item[^"]*")', 1)) AS c2,
  list_filter(regexp_extract_all(h, '(?s)(<article\\b[^>]*\\bclass="(?:[^"]*\\s)?product(?:\\s[^"]*)?"[^>]*>.*?(?:</article>|$))', 1), lambda x: regexp_matches(x, '<a\\b[^>]*\\shref="[^"]*/producto/')) AS a4,
  list_filter(regexp_extract_all(h, '(?s)(<li\\b[^>]*\\bclass="(?:[^"]*\\s)?product(?:\\s[^"]*)?"[^>]*>.*?(?:</li>|$))', 1), lambda x: regexp_matches(x, '<a\\b[^>]*\\shref="[^"]*/producto/')) AS a5
FROM p)
SELECT page_id, store, origin_category, page_no,
  (CASE WHEN store <> 'Pacifico' THEN n
        WHEN c1 > 0 THEN len(a1) WHEN c2 > 0 THEN len(a2)
        WHEN len(a3_all) > 0 THEN len(list_filter(a3_all, lambda x: regexp_matches(x, '<a\\b[^>]*\\shref="[^"]*/producto/')))
        WHEN len(regexp_extract_all(h, '<article\\b[^>]*\\bclass="(?:[^"]*\\s)?product(?:\\s[^"]*)?"')) > 0 THEN len(a4)
        ELSE len(a5) END)::BIGINT AS cards
FROM c"""


# A link anchor: '<a' start tag with an href attribute.
ANCHOR = '(?s)<a\\b[^>]*?\\shref="([^"]*)"'


def anchors(p: DataFrame) -> DataFrame:
    hrefs = F.regexp_extract_all(F.col("html"), F.lit(ANCHOR), 1)
    a = p.where(F.col("html").isNotNull()).select(
        "page_id", "url", F.posexplode(hrefs).alias("i", "raw")
    )
    href = H.decode_entities(F.col("raw"))
    return a.select(
        "page_id", (F.col("i") + 1).cast("int").alias("ord"), href.alias("href"),
        links.resolve_link(href, F.col("url")).alias("link"),
    )


def page_anchors(spark: SparkSession, tables: str) -> DataFrame:
    """Every link anchor on every saved page, resolved against the page address."""
    return anchors(pages(spark, tables))


def first_seen_links(spark: SparkSession, tables: str) -> DataFrame:
    """Per page, the first anchor of each distinct resolved link and how often it repeats."""
    a = anchors(pages(spark, tables))
    return a.groupBy("page_id", "link").agg(
        F.min("ord").alias("ord"), F.count(F.lit(1)).alias("n_seen")
    )


def page_title_fallback(spark: SparkSession, tables: str) -> DataFrame:
    """Page heading: first h1 text, else title text, else ''."""
    h = F.col("html")
    cands = [H.inner_text(H.first_inner(h, "h1")), H.inner_text(H.first_inner(h, "title"))]
    chosen = F.lit(None).cast("string")
    for c in reversed(cands):
        chosen = F.when(c.isNotNull() & (c != ""), c).otherwise(chosen)
    return pages(spark, tables).select(
        "page_id", F.coalesce(text.strip_ws(chosen), F.lit("")).alias("heading")
    )


def _decode_sql(x: str) -> str:
    out = x
    for ent, ch in H.ENTITIES:
        e, c = ent.replace("'", "''"), ch.replace("'", "''")
        out = f"replace({out}, '{e}', '{c}')"
    return out


def _first_inner_sql(tag: str) -> str:
    pat = f"(?is)<{tag}\\b[^>]*>(.*?)</{tag}>"
    return (f"CASE WHEN regexp_matches(html, '{pat}') THEN "
            f"{_decode_sql(f'regexp_replace(regexp_extract(html, {chr(39)}{pat}{chr(39)}, 1), {chr(39)}<[^>]*>{chr(39)}, {chr(39)}{chr(39)}, {chr(39)}g{chr(39)})')} END")


PAGE_TITLE_FALLBACK_SQL = f"""
WITH c AS (SELECT page_id, {_first_inner_sql('h1')} AS a, {_first_inner_sql('title')} AS b FROM listing_pages)
SELECT page_id, coalesce({q.trim_ws("CASE WHEN a IS NOT NULL AND a <> '' THEN a WHEN b IS NOT NULL AND b <> '' THEN b END")}, '') AS heading
FROM c"""


NAV = '(?s)<nav class="pagination">(.*?)(?:</nav>|$)'
NAV_ANCHOR = "(?s)<a\\b([^>]*)>(.*?)</a>"


def last_page_detect(spark: SparkSession, tables: str) -> DataFrame:
    """Whether more pages follow each page: highest label, active label, next link."""
    p = card_counts(pages(spark, tables).where(F.col("html").isNotNull()))
    nav = pages(spark, tables).where(F.col("html").isNotNull()).select(
        "page_id", F.regexp_extract(F.col("html"), NAV, 1).alias("nav")
    )
    attrs = F.regexp_extract_all(F.col("nav"), F.lit(NAV_ANCHOR), 1)
    texts = F.transform(F.regexp_extract_all(F.col("nav"), F.lit(NAV_ANCHOR), 2), lambda x: H.inner_text(x))
    a = F.arrays_zip(attrs.alias("a"), texts.alias("t"))

    def cls(x: Column) -> Column:
        return F.regexp_extract(x["a"], 'class="([^"]*)"', 1)

    labels = F.transform(F.filter(a, lambda x: x["t"].rlike("^\\s*[0-9]+\\s*$")),
                         lambda x: F.trim(x["t"]).try_cast("int"))
    active = F.filter(a, lambda x: cls(x).contains("active"))
    nexts = F.filter(a, lambda x: cls(x).rlike("(^|\\s)next(\\s|$)"))
    n = nav.select(
        "page_id",
        F.array_max(labels).alias("max_label"),
        money.first_int(F.get(active, 0)["t"]).alias("active_label"),
        (F.size(nexts) > 0).alias("has_next"),
    )
    j = n.join(p.select("page_id", "cards"), "page_id")
    is_last = ~F.col("has_next") | F.coalesce(F.col("active_label") >= F.col("max_label"), F.lit(False)) \
        | (F.col("cards") == 0)
    return j.select("page_id", "max_label", "active_label", "has_next", is_last.alias("is_last"))


def seeds(spark: SparkSession, tables: str) -> DataFrame:
    """Seed table, broadcast when its size is within the configuration bound."""
    s = read_table(spark, tables, "crawl_seeds")
    return F.broadcast(s) if s.count() <= MAX_BROADCAST_SEEDS else s


def grid(runs: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Pages 1..n per (run_id, seed_id); n = the seed's page cap, else ``seen_max``."""
    j = runs.join(seeds_df.select("seed_id", "url", "max_pages"), "seed_id")
    n = F.coalesce(F.col("max_pages"), F.col("seen_max"))
    g = j.select("run_id", "seed_id", "url", F.explode(F.sequence(F.lit(1), n)).alias("page_no"))
    u = F.when(F.col("page_no") == 1, F.col("url")).otherwise(
        F.concat(F.col("url"), F.lit("?page="), F.col("page_no").cast("string"))
    )
    return g.select("run_id", "seed_id", F.col("page_no").cast("int").alias("page_no"), u.alias("url"))


def seed_page_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Page requests each crawl run may make per seed, bounded by its page cap."""
    runs = pages(spark, tables).groupBy("run_id", "seed_id").agg(F.max("page_no").alias("seen_max"))
    return grid(runs, seeds(spark, tables))


SEED_PAGE_GRID_SQL = """
WITH r AS (SELECT run_id, seed_id, max(page_no) AS seen_max FROM listing_pages GROUP BY ALL),
g AS (SELECT r.run_id, r.seed_id, s.url, unnest(generate_series(1, coalesce(s.max_pages, r.seen_max))) AS page_no
      FROM r JOIN crawl_seeds s USING (seed_id))
SELECT run_id, seed_id, page_no::INTEGER AS page_no,
  CASE WHEN page_no = 1 THEN url ELSE url || '?page=' || page_no::VARCHAR END AS url FROM g"""


def _coverage_grid(spark: SparkSession, tables: str) -> DataFrame:
    p = pages(spark, tables)
    ff = read_table(spark, tables, "fetch_failures")
    seen = p.select("run_id", "seed_id", "page_no").unionByName(ff.select("run_id", "seed_id", "page_no"))
    runs = seen.groupBy("run_id", "seed_id").agg(F.max("page_no").alias("seen_max"))
    g = grid(runs, seeds(spark, tables))
    empty = (
        card_counts(p).groupBy(*PAGE_KEY).agg(F.max("cards").alias("most"))
        .where(F.col("most") == 0).groupBy("run_id", "seed_id").agg(F.min("page_no").alias("cut"))
    )
    return g.join(empty, ["run_id", "seed_id"], "left").where(
        F.col("cut").isNull() | (F.col("page_no") <= F.col("cut"))
    ).drop("cut")


def _attempts(spark: SparkSession, tables: str) -> DataFrame:
    ff = read_table(spark, tables, "fetch_failures")
    return ff.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("error", F.struct("attempt", "failed_at", "failure_id")).alias("last_error"),
    )


def missing_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Grid pages of each run that never arrived, up to the seed's first empty page."""
    g = _coverage_grid(spark, tables)
    arrived = pages(spark, tables).select(*PAGE_KEY).distinct()
    miss = g.join(arrived, PAGE_KEY, "left_anti")
    return miss.join(_attempts(spark, tables), PAGE_KEY, "left").select(
        *PAGE_KEY, F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_error"
    )


_GRID_ALL_SQL = f"""
seen AS (SELECT run_id, seed_id, page_no FROM listing_pages UNION ALL SELECT run_id, seed_id, page_no FROM fetch_failures),
r AS (SELECT run_id, seed_id, max(page_no) AS seen_max FROM seen GROUP BY ALL),
g AS (SELECT r.run_id, r.seed_id, s.url, unnest(generate_series(1, coalesce(s.max_pages, r.seen_max))) AS page_no
      FROM r JOIN crawl_seeds s USING (seed_id)),
cp AS ({CARDS_PER_PAGE_SQL.strip()}),
cpk AS (SELECT p.run_id, p.seed_id, p.page_no, max(cp.cards) AS most FROM listing_pages p JOIN cp USING (page_id) GROUP BY ALL),
cut AS (SELECT run_id, seed_id, min(page_no) AS cut FROM cpk WHERE most = 0 GROUP BY ALL),
grid AS (SELECT g.* FROM g LEFT JOIN cut USING (run_id, seed_id) WHERE cut.cut IS NULL OR g.page_no <= cut.cut),
att AS (SELECT run_id, seed_id, page_no, count(*) AS attempts,
          arg_max(error, (attempt, failed_at, failure_id)) AS last_error FROM fetch_failures GROUP BY ALL),
missing AS (SELECT grid.run_id, grid.seed_id, grid.page_no::INTEGER AS page_no, grid.url,
              coalesce(att.attempts, 0) AS attempts, att.last_error
            FROM grid LEFT JOIN att USING (run_id, seed_id, page_no)
            WHERE NOT EXISTS (SELECT 1 FROM listing_pages p WHERE p.run_id = grid.run_id
                              AND p.seed_id = grid.seed_id AND p.page_no = grid.page_no))"""

MISSING_PAGES_SQL = "WITH " + _GRID_ALL_SQL.strip() + """
SELECT run_id, seed_id, page_no, attempts, last_error FROM missing"""


def refetch_list(spark: SparkSession, tables: str) -> DataFrame:
    """Pages to request again: missing, or every arrived copy bad; under the retry limit."""
    miss = missing_pages(spark, tables).select(*PAGE_KEY)
    p = pages(spark, tables)
    all_bad = (
        p.groupBy(*PAGE_KEY).agg(F.bool_and(is_bad(F.col("html"))).alias("all_bad"))
        .where(F.col("all_bad")).select(*PAGE_KEY)
    )
    cand = miss.unionByName(all_bad).distinct()
    j = cand.join(_attempts(spark, tables), PAGE_KEY, "left").withColumn(
        "attempts", F.coalesce("attempts", F.lit(0)).cast("bigint")
    ).where(F.col("attempts") < MAX_ATTEMPTS)
    s = seeds(spark, tables).select("seed_id", "url")
    u = F.when(F.col("page_no") == 1, F.col("url")).otherwise(
        F.concat(F.col("url"), F.lit("?page="), F.col("page_no").cast("string"))
    )
    return j.join(s, "seed_id").select(*PAGE_KEY, (F.col("attempts") + 1).alias("next_attempt"), u.alias("url"))


REFETCH_LIST_SQL = "WITH " + _GRID_ALL_SQL.strip() + f""",
allbad AS (SELECT run_id, seed_id, page_no FROM listing_pages GROUP BY ALL HAVING bool_and({_bad_sql()})),
cand AS (SELECT run_id, seed_id, page_no FROM missing UNION SELECT run_id, seed_id, page_no FROM allbad)
SELECT c.run_id, c.seed_id, c.page_no, coalesce(att.attempts, 0) + 1 AS next_attempt,
  CASE WHEN c.page_no = 1 THEN s.url ELSE s.url || '?page=' || c.page_no::VARCHAR END AS url
FROM cand c LEFT JOIN att USING (run_id, seed_id, page_no) JOIN crawl_seeds s USING (seed_id)
WHERE coalesce(att.attempts, 0) < 3"""


def crawl_run_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per crawl run and seed: pages arrived and bad, failures, cards and empty pages."""
    p = pages(spark, tables)
    c = card_counts(p).join(p.select("page_id", is_bad(F.col("html")).alias("bad")), "page_id")
    pg = c.groupBy("run_id", "seed_id").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("bad").alias("bad_pages"),
        F.sum("cards").alias("cards"), F.count_if(F.col("cards") == 0).alias("empty_pages"),
        F.min("scraped_at").alias("p_first"), F.max("scraped_at").alias("p_last"),
    )
    ff = read_table(spark, tables, "fetch_failures").groupBy("run_id", "seed_id").agg(
        F.count(F.lit(1)).alias("failures"), F.min("failed_at").alias("f_first"),
        F.max("failed_at").alias("f_last"),
    )
    j = pg.join(ff, ["run_id", "seed_id"], "full_outer")
    z = F.lit(0).cast("bigint")
    return j.select(
        "run_id", "seed_id",
        F.coalesce("pages", z).alias("pages"), F.coalesce("bad_pages", z).alias("bad_pages"),
        F.coalesce("failures", z).alias("failures"), F.coalesce("cards", z).cast("bigint").alias("cards"),
        F.coalesce("empty_pages", z).alias("empty_pages"),
        F.least("p_first", "f_first").alias("first_at"), F.greatest("p_last", "f_last").alias("last_at"),
    )


CRAWL_RUN_SUMMARY_SQL = f"""
WITH cp AS ({CARDS_PER_PAGE_SQL.strip()}),
pg AS (SELECT p.run_id, p.seed_id, count(*) AS pages, count(*) FILTER (WHERE {_bad_sql('p.html')}) AS bad_pages,
         sum(cp.cards) AS cards, count(*) FILTER (WHERE cp.cards = 0) AS empty_pages,
         min(p.scraped_at) AS p_first, max(p.scraped_at) AS p_last
       FROM listing_pages p JOIN cp USING (page_id) GROUP BY ALL),
ff AS (SELECT run_id, seed_id, count(*) AS failures, min(failed_at) AS f_first, max(failed_at) AS f_last FROM fetch_failures GROUP BY ALL)
SELECT run_id, seed_id, coalesce(pages, 0) AS pages, coalesce(bad_pages, 0) AS bad_pages,
  coalesce(failures, 0) AS failures, coalesce(cards, 0)::BIGINT AS cards, coalesce(empty_pages, 0) AS empty_pages,
  CASE WHEN p_first IS NULL THEN f_first WHEN f_first IS NULL THEN p_first ELSE least(p_first, f_first) END AS first_at,
  CASE WHEN p_last IS NULL THEN f_last WHEN f_last IS NULL THEN p_last ELSE greatest(p_last, f_last) END AS last_at
FROM pg FULL OUTER JOIN ff USING (run_id, seed_id)"""


# Price texts: each <bdi> element, and each <span> directly inside a price element.
PRICE_TEXT = ('(?s)<bdi\\b[^>]*>(.*?)</bdi>'
              '|<[a-zA-Z][a-zA-Z0-9]*\\b[^>]*\\bclass="(?:price|precio)"[^>]*>\\s*<span\\b[^>]*>(.*?)</span>')


def price_text_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Every price text of the pages read as whole pesos."""
    h = F.col("html")
    whole = F.regexp_extract_all(h, F.lit(PRICE_TEXT), 0)
    g1 = F.regexp_extract_all(h, F.lit(PRICE_TEXT), 1)
    g2 = F.regexp_extract_all(h, F.lit(PRICE_TEXT), 2)
    z = F.arrays_zip(whole.alias("w"), g1.alias("a"), g2.alias("b"))
    t = F.transform(z, lambda x: F.when(x["w"].startswith("<bdi"), x["a"]).otherwise(x["b"]))
    e = pages(spark, tables).where(h.isNotNull()).select("page_id", F.posexplode(t).alias("i", "text"))
    return e.select("page_id", (F.col("i") + 1).cast("int").alias("ord"), "text",
                    money.digits_value(F.col("text")).alias("value"))


PRICE_TEXT_PARSE_SQL = f"""
WITH m AS (SELECT page_id,
  regexp_extract_all(html, '{PRICE_TEXT}', 0) AS w,
  regexp_extract_all(html, '{PRICE_TEXT}', 1) AS a,
  regexp_extract_all(html, '{PRICE_TEXT}', 2) AS b
  FROM listing_pages WHERE html IS NOT NULL),
e AS (SELECT page_id, unnest(range(1, len(w) + 1)) AS ord, unnest(w) AS w1, unnest(a) AS a1, unnest(b) AS b1 FROM m)
SELECT page_id, ord::INTEGER AS ord, CASE WHEN starts_with(w1, '<bdi') THEN a1 ELSE b1 END AS text,
  {q.digits("CASE WHEN starts_with(w1, '<bdi') THEN a1 ELSE b1 END")} AS value
FROM e"""


def price_set_resolve(spark: SparkSession, tables: str) -> DataFrame:
    """List price and promotion of each card of the store with price sets."""
    p = pages(spark, tables).where((F.col("store") == "Sabana") & F.col("html").isNotNull())
    arts = F.regexp_extract_all(F.col("html"), F.lit("(?s)(<article\\b[^>]*>.*?</article>)"), 1)
    c = p.select("page_id", F.posexplode(arts).alias("i", "card"))
    texts = F.transform(
        F.regexp_extract_all(F.col("card"), F.lit('(?s)<p class="price"[^>]*>(.*?)</p>'), 1),
        lambda x: H.inner_text(x),
    )
    vals = F.array_distinct(F.filter(F.transform(texts, lambda x: money.digits_value(x)),
                                     lambda v: v > 1000))
    v = c.select("page_id", (F.col("i") + 1).cast("int").alias("pos"), vals.alias("v"))
    n = F.size("v")
    hi, lo = F.array_max("v"), F.array_min("v")
    return v.select(
        "page_id", "pos",
        F.when(n >= 1, hi).alias("precio"),
        F.when(n >= 2, lo).alias("promocion"),
        F.when(n >= 2, money.implied_discount(hi, lo)).alias("descuento_pct"),
    )


PRICE_SET_RESOLVE_SQL = """
WITH c AS (SELECT page_id, unnest(range(1, len(a) + 1)) AS pos, unnest(a) AS card FROM
  (SELECT page_id, regexp_extract_all(html, '(?s)(<article\\b[^>]*>.*?</article>)', 1) AS a
   FROM listing_pages WHERE store = 'Sabana' AND html IS NOT NULL)),
v AS (SELECT page_id, pos, list_distinct(list_filter(list_transform(
        regexp_extract_all(card, '(?s)<p class="price"[^>]*>(.*?)</p>', 1),
        lambda x: try_cast(nullif(regexp_replace(x, '[^0-9]', '', 'g'), '') AS BIGINT)), lambda y: y > 1000)) AS v FROM c)
SELECT page_id, pos::INTEGER AS pos, CASE WHEN len(v) >= 1 THEN list_max(v) END AS precio,
  CASE WHEN len(v) >= 2 THEN list_min(v) END AS promocion,
  CASE WHEN len(v) >= 2 THEN round_even(100 - list_min(v) * 100.0 / list_max(v), 0)::INTEGER END AS descuento_pct
FROM v"""

# Card containers of the store with price pairs.
PAIR_CARD = ('(?s)(<(div|li|article)\\b[^>]*\\bclass="(?:e-loop-item|e-loop-item post-1|e-con e-child|product)"'
             '[^>]*>.*?(?:</\\2>|$))')


def price_pair_resolve(spark: SparkSession, tables: str) -> DataFrame:
    """Price and promotion of each card from its price texts and percent badge."""
    p = pages(spark, tables).where((F.col("store") == "Pacifico") & F.col("html").isNotNull())
    c = p.select("page_id", F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(PAIR_CARD), 1)).alias("i", "card"))
    bdis = F.regexp_extract_all(F.col("card"), F.lit("(?s)<bdi\\b[^>]*>(.*?)</bdi>"), 1)
    vals = F.transform(F.filter(bdis, lambda x: x.rlike("[0-9]")), lambda x: money.digits_value(x))
    badge = F.regexp_extract(F.col("card"), '(?s)<span\\b[^>]*\\bclass="onsale"[^>]*>(.*?)</span>', 1)
    v = c.select("page_id", (F.col("i") + 1).cast("int").alias("pos"), vals.alias("v"),
                 F.coalesce(money.first_int(badge), F.lit(0)).alias("pct"))
    n = F.size("v")
    one = F.get(F.col("v"), 0)
    return v.select(
        "page_id", "pos",
        F.when(n == 2, F.array_max("v")).when(n == 1, one).alias("precio"),
        F.when(n == 2, F.array_min("v")).when((n == 1) & (F.col("pct") > 0),
                                              money.promo_from_badge(one, F.col("pct"))).alias("promocion"),
        "pct",
    )


PRICE_PAIR_RESOLVE_SQL = f"""
WITH c AS (SELECT page_id, unnest(range(1, len(a) + 1)) AS pos, unnest(a) AS card FROM
  (SELECT page_id, regexp_extract_all(html, '(?s)(<(?:div|li|article)\\b[^>]*\\bclass="(?:e-loop-item|e-loop-item post-1|e-con e-child|product)"[^>]*>.*?(?:</div>|</li>|</article>|$))', 1) AS a
   FROM listing_pages WHERE store = 'Pacifico' AND html IS NOT NULL)),
v AS (SELECT page_id, pos,
  list_transform(list_filter(regexp_extract_all(card, '(?s)<bdi\\b[^>]*>(.*?)</bdi>', 1), lambda x: regexp_matches(x, '[0-9]')),
    lambda x: try_cast(nullif(regexp_replace(x, '[^0-9]', '', 'g'), '') AS BIGINT)) AS v,
  coalesce({q.first_int("regexp_extract(card, '(?s)<span\\b[^>]*\\bclass=\"onsale\"[^>]*>(.*?)</span>', 1)")}, 0) AS pct
  FROM c)
SELECT page_id, pos::INTEGER AS pos,
  CASE WHEN len(v) = 2 THEN list_max(v) WHEN len(v) = 1 THEN v[1] END AS precio,
  CASE WHEN len(v) = 2 THEN list_min(v) WHEN len(v) = 1 AND pct > 0 THEN (round_even(v[1] * (1 - pct / 100.0) / 1000.0, 0) * 1000)::BIGINT END AS promocion,
  pct
FROM v"""


RATING = '(?s)<span class="rating">(.*?)</span>'


def rating_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Star ratings read from the cards' rating texts, valid range only."""
    e = pages(spark, tables).where(F.col("html").isNotNull()).select(
        "page_id", F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(RATING), 1)).alias("i", "text")
    )
    return e.select("page_id", (F.col("i") + 1).cast("int").alias("ord"), "text",
                    money.rating_value(F.col("text")).alias("rating"))


RATING_PARSE_SQL = f"""
WITH m AS (SELECT page_id, regexp_extract_all(html, '{RATING}', 1) AS t FROM listing_pages WHERE html IS NOT NULL),
e AS (SELECT page_id, unnest(range(1, len(t) + 1)) AS ord, unnest(t) AS text FROM m),
r AS (SELECT *, try_cast(replace(nullif(regexp_extract(text, '([0-9][.,][0-9])', 1), ''), ',', '.') AS DOUBLE) AS v FROM e)
SELECT page_id, ord::INTEGER AS ord, text, CASE WHEN v > 0 AND v <= 5 THEN v END AS rating FROM r"""


def _llanos_cards(spark: SparkSession, tables: str) -> DataFrame:
    p = pages(spark, tables).where((F.col("store") == "Llanos") & F.col("html").isNotNull())
    pat = '(?s)(<a\\b[^>]*data-pod="catalyst-pod"[^>]*>.*?</a>)'
    return p.select("page_id", F.posexplode(F.regexp_extract_all(F.col("html"), F.lit(pat), 1)).alias("i", "card")) \
        .select("page_id", (F.col("i") + 1).cast("int").alias("pos"), "card")


def image_pick(spark: SparkSession, tables: str) -> DataFrame:
    """Image of each marketplace card: on the store's image host, source sets as fallback."""
    c = _llanos_cards(spark, tables)
    card = F.col("card")
    img_src = F.regexp_extract_all(card, F.lit('(?s)<img\\b[^>]*?\\ssrc="([^"]*)"'), 1)
    img_set = F.regexp_extract_all(card, F.lit('(?s)<img\\b[^>]*?\\ssrcset="([^"]*)"'), 1)
    src_set = F.regexp_extract_all(card, F.lit('(?s)<source\\b[^>]*?\\ssrcset="([^"]*)"'), 1)
    return c.select("page_id", "pos", ca.pick_image(img_src, img_set, src_set, LLANOS_IMAGE_HOST).alias("image"))


def marketplace_cards(spark: SparkSession, tables: str) -> DataFrame:
    """Name, list price, promotion and discount of each marketplace card that has a name."""
    card = F.col("card")
    found = _llanos_cards(spark, tables).select(
        "page_id", "pos", mp.name(card).alias("nombre"), mp.prices(card).alias("p"), mp.discount(card).alias("descuento_pct"))
    return found.where("nombre <> ''").select("page_id", "pos", "nombre", "p.precio", "p.promocion", "descuento_pct")


def seller_name(shown: Column) -> Column:
    """The seller a card shows, without a leading 'Por '; the store itself when none is left."""
    name = text.strip_ws(F.regexp_replace(F.concat(text.strip_ws(shown), F.lit(" ")), "^Por ", ""))
    return F.when(name != "", name).otherwise(F.lit(LLANOS_DEFAULT_SELLER))


def seller_default(spark: SparkSession, tables: str) -> DataFrame:
    """Seller of each marketplace card; the store itself when the card names none."""
    c = _llanos_cards(spark, tables)
    raw = F.regexp_extract(F.col("card"), '(?s)<b class="pod-seller"[^>]*>(.*?)</b>', 1)
    return c.select("page_id", "pos", seller_name(H.inner_text(raw)).alias("seller"))


def card_extraction(spark: SparkSession, tables: str) -> DataFrame:
    """Every page exploded into raw card rows (texts, attributes, links, image sources)."""
    c = ca.explode_cards(pages(spark, tables).where(F.col("html").isNotNull()))
    return ca.raw_fields(c).drop("card")


LAST_PAGE_DETECT_SQL = f"""
WITH cp AS ({CARDS_PER_PAGE_SQL.strip()}),
n AS (SELECT page_id, regexp_extract(html, '{NAV}', 1) AS nav FROM listing_pages WHERE html IS NOT NULL),
a AS (SELECT page_id, regexp_extract_all(nav, '{NAV_ANCHOR}', 1) AS attrs,
        list_transform(regexp_extract_all(nav, '{NAV_ANCHOR}', 2), lambda x: {_decode_sql("regexp_replace(x, '<[^>]*>', '', 'g')")}) AS texts FROM n),
z AS (SELECT page_id, list_transform(range(1, len(attrs) + 1), lambda i: {{'a': attrs[i], 't': texts[i]}}) AS items FROM a),
f AS (SELECT page_id,
  list_max(list_transform(list_filter(items, lambda x: regexp_matches(x.t, '^\\s*[0-9]+\\s*$')), lambda x: try_cast(trim(x.t) AS INTEGER))) AS max_label,
  {q.first_int("(list_filter(items, lambda x: contains(regexp_extract(x.a, 'class=\"([^\"]*)\"', 1), 'active'))[1]).t")} AS active_label,
  len(list_filter(items, lambda x: regexp_matches(regexp_extract(x.a, 'class=\"([^\"]*)\"', 1), '(^|\\s)next(\\s|$)'))) > 0 AS has_next
  FROM z)
SELECT f.page_id, max_label, active_label, has_next,
  (NOT has_next OR coalesce(active_label >= max_label, false) OR cp.cards = 0) AS is_last
FROM f JOIN cp USING (page_id)"""

_LLANOS_CARDS_SQL = """c AS (SELECT page_id, unnest(range(1, len(a) + 1))::INTEGER AS pos, unnest(a) AS card FROM
  (SELECT page_id, regexp_extract_all(html, '(?s)(<a\\b[^>]*data-pod="catalyst-pod"[^>]*>.*?</a>)', 1) AS a
   FROM listing_pages WHERE store = 'Llanos' AND html IS NOT NULL))"""


def _last_on_host_sql(srcset: str) -> str:
    urls = (f"list_filter(list_transform(string_split_regex({srcset}, ',\\s+http'), "
            f"lambda e, i: regexp_extract(CASE WHEN i = 1 THEN e ELSE 'http' || e END, '^(\\S*)', 1)), "
            f"lambda u: contains(u, '{LLANOS_IMAGE_HOST}'))")
    return f"CASE WHEN {srcset} IS NOT NULL AND len({urls}) > 0 THEN {urls}[-1] END"


IMAGE_PICK_SQL = "WITH " + _LLANOS_CARDS_SQL + f""",
s AS (SELECT page_id, pos,
  nullif(regexp_extract(card, '(?s)<img\\b[^>]*?\\ssrc="([^"]*)"', 1), '') AS src,
  CASE WHEN regexp_matches(card, '(?s)<img\\b[^>]*?\\ssrcset="') THEN regexp_extract(card, '(?s)<img\\b[^>]*?\\ssrcset="([^"]*)"', 1) END AS iset,
  CASE WHEN regexp_matches(card, '(?s)<source\\b[^>]*?\\ssrcset="') THEN regexp_extract(card, '(?s)<source\\b[^>]*?\\ssrcset="([^"]*)"', 1) END AS sset
  FROM c)
SELECT page_id, pos, coalesce(CASE WHEN starts_with(src, 'http') AND contains(src, '{LLANOS_IMAGE_HOST}') THEN src END,
  {_last_on_host_sql('iset')}, {_last_on_host_sql('sset')}) AS image
FROM s"""

SELLER_DEFAULT_SQL = "WITH " + _LLANOS_CARDS_SQL + f""",
s AS (SELECT page_id, pos, {q.trim_ws("regexp_replace(" + q.trim_ws(_decode_sql("regexp_replace(regexp_extract(card, '(?s)<b class=\"pod-seller\"[^>]*>(.*?)</b>', 1), '<[^>]*>', '', 'g')")) + " || ' ', '^Por ', '')")} AS name FROM c)
SELECT page_id, pos, CASE WHEN name <> '' THEN name ELSE 'Llanos' END AS seller FROM s"""
