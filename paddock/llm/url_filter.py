"""Allow and block decisions for pages, carried over to their aliases.

Rules name a host (with its subdomains) and the start of a path; the longest
fitting rule decides. A page without a rule of its own may be another name for
one that has: redirects and canonical links connect such pages, and every
connected group shares its decisions, as do addresses that differ only in form
(see :func:`plain_form`). An explicit allow anywhere in the group
outweighs blocks; a group without any decision is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.shared import broadcast_up_to, lower_ascii, stored
from paddock.sources.tables import read_table

MAX_BROADCAST_RULES = 1_000_000
DEFAULT_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
                 ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def _rest(url: Column) -> Column:
    """What follows the first ``://``; '' without one."""
    return F.coalesce(F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))), F.lit(""))


def host(url: Column) -> Column:
    return lower_ascii(F.regexp_extract(_rest(url), r"^[^/?#]*", 0))


def path(url: Column) -> Column:
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def plain_form(url: Column) -> Column:
    """One name for addresses that differ only in scheme, ``www.``, fragment, tracking parameters or a closing slash; NULL without a host."""
    query = F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_[^=]*|gclid|fbclid|ref)(=|$)"))
    name = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), r"/+$", ""), F.lit("?"), F.array_join(kept, "&"))
    return F.when(host(url) != "", name)


def _from_folder(folder: Column, link: Column) -> Column:
    """The path that a relative link leads to, with ``.`` and ``..`` resolved; what follows ``?`` or ``#`` stays as it is."""
    steps = F.split(F.concat(folder, F.regexp_extract(link, r"^[^?#]*", 0)), "/")
    start = F.slice(steps, 1, 0)
    back = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    found = F.aggregate(steps, start, lambda done, s: F.when(s == "..", back(done)).when(s == ".", done).otherwise(F.concat(done, F.array(s))))
    # A last step of dots stands for a folder.
    closing = F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise("")
    return F.concat(F.array_join(found, "/"), closing, F.regexp_extract(link, r"[?#].*$", 0))


def _links(pages: DataFrame) -> DataFrame:
    """url and target of every canonical link and immediate redirect in the pages' HTML, as absolute addresses."""
    canonical = F.regexp_extract("html", r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(F.regexp_extract(canonical, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
                      F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    link = F.explode(F.filter(targets, lambda t: t != ""))
    scheme = F.regexp_extract("url", r"^[^:]*:", 0)
    site = F.concat(scheme, F.lit("//"), host(F.col("url")))
    absolute = (F.when(F.col("link").contains("://"), F.col("link"))
                .when(F.col("link").startswith("//"), F.concat(scheme, F.col("link")))
                .when(F.col("link").startswith("/"), F.concat(site, F.col("link")))
                .when(F.col("link").rlike("^[?#]"), F.concat(site, path(F.col("url")), F.col("link")))
                .otherwise(F.concat(site, _from_folder(F.coalesce(F.nullif(F.regexp_extract(path(F.col("url")), r"^.*/", 0), F.lit("")), F.lit("/")), F.col("link")))))
    return pages.where((host(F.col("url")) != "") & F.col("html").isNotNull()).select("url", link.alias("link")).select("url", absolute.alias("target"))


def _with_rule(places: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct (host, path) with the longest fitting rule and its verdict; places without one are left out."""
    labels = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("_host"), F.col("path").alias("_path"), "verdict")
    fits = places.select("host", "path", F.explode(tails).alias("_tail")).join(
        rules, (F.col("_tail") == F.col("_host")) & F.col("path").startswith(F.col("_path")))
    rule = F.concat("_host", "_path")
    # Of equally long rules the one for the longer host wins, then allow.
    best = F.max(F.struct(F.length(rule).alias("n"), F.length("_host").alias("h"), (F.col("verdict") == "allow").alias("ok"), rule.alias("rule"), "verdict"))
    return fits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """The decision for every page: page_id, host, path, rule and verdict, one row per input row.

    ``pages`` has page_id, url and html; ``rules`` has host, path and verdict
    (allow or block); ``redirects``, if known from the crawl, has url and target.
    An address that is NULL or has no ``://`` has an empty host and path, fits no
    rule and is allowed.
    """
    url = F.col("url")
    places = stored(pages.select("page_id", host(url).alias("host"), path(url).alias("path"), plain_form(url).alias("node")), "places")
    links = _links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target").dropna())
    target = F.col("target")
    links = stored(links.select(plain_form(url).alias("a"), plain_form(target).alias("b"), host(target).alias("host"), path(target).alias("path")), "links")
    rules = broadcast_up_to(stored(rules, "rules"), MAX_BROADCAST_RULES)
    known = places.select("node", "host", "path").unionByName(links.select(F.col("b").alias("node"), "host", "path")).distinct()
    ruled = stored(_with_rule(known.select("host", "path").distinct(), rules), "ruled")
    groups = stored(connected_components(links.select("a", "b")), "aliases")
    # A node without links to others is a group of its own.
    group = F.coalesce("component", "node")
    decided = known.join(ruled, ["host", "path"]).join(groups, "node", "left").groupBy(group.alias("group")).agg(
        F.max(F.col("verdict") == "allow").alias("allowed"))
    rows = places.join(ruled, ["host", "path"], "left").join(groups, "node", "left").withColumn("group", group).join(decided, "group", "left")
    inherited = F.when(~F.col("allowed"), "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", inherited).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by the default rules and the pages' own redirects and canonical links."""
    rules = spark.createDataFrame(DEFAULT_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
