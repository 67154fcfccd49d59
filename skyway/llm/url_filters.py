"""Block or allow urls, with decisions carried over to their aliases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyway.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    return F.when(F.contains(url, F.lit("://")), F.substring(url, F.locate("://", url) + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for a null url or one without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path up to the query or fragment; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule ``host/path`` that fits, as a struct (rule, verdict); null if none does.

    ``rules`` is a policy as people write it: pairs of ``allow`` or ``block``
    and a host (with all its subdomains) followed by the start of a path.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r)):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | F.endswith(host, F.lit("." + own_host))) & F.startswith(path, F.lit(slash + own_path))
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical-link edges (``url``, ``target``) stated in the pages' html.

    Reads ``<link rel=canonical href=...>`` and ``<meta http-equiv=refresh
    content="0; url=...">`` and resolves relative addresses against the page.
    """
    canonical = F.regexp_extract("html", r"(?i)<link\s[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?i)<meta\s[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    found = F.array(
        F.regexp_extract(canonical, r"(?i)\shref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(refresh, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    scheme = F.substring_index("url", "://", 1)
    top = F.concat(scheme, F.lit("://"), host_of(F.col("url")))
    to = F.replace(F.col("to"), F.lit("&amp;"), F.lit("&"))
    target = (F.when(F.contains(to, F.lit("://")), to)
              .when(F.startswith(to, F.lit("//")), F.concat(scheme, F.lit(":"), to))
              .when(F.startswith(to, F.lit("/")), F.concat(top, to))
              .otherwise(F.concat(top, F.regexp_replace(path_of(F.col("url")), r"[^/]*$", ""), to)))
    return (pages.where(F.contains("url", F.lit("://"))).select("url", F.explode(found).alias("to")).where("to <> ''")
            .select("url", target.alias("target")))


def _address(url: Column) -> Column:
    """What an alias is known by: the url without scheme and fragment, its host lower-cased."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)
    return F.concat(host_of(url), path_of(url), F.coalesce(query, F.lit("")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Verdict for every row of ``pages`` (``page_id``, ``url``, ``html``).

    A url that a rule fits gets that rule's verdict.  Any other url belongs to
    the class of addresses that redirects and canonical links connect, in
    either direction and over any number of steps: if a rule allows a member of
    the class explicitly it is allowed, else if a rule blocks a member it is
    blocked, else it is allowed.  ``redirects`` (``url``, ``target``) adds
    edges seen while crawling to those stated in the html.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits), ``verdict``.  A null url, or one without ``://``, has
    an empty host and path, fits no rule and is allowed; null html has no
    links; repeated rows are judged alike; other columns are ignored.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    ends = links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b"))
    # the edges keep whole addresses, so that rules can judge members that are no pages
    classes = connected_components(ends.where("a <> '' and b <> ''"))
    host = F.regexp_extract("node", r"^[^/?#]*", 0)
    path = F.regexp_extract("node", r"^[^/?#]*([^?#]*)", 1)
    judged = classes.withColumn("own", fitting_rule(host, path, rules)["verdict"])
    decided = (judged.where("own is not null").groupBy("component")
               .agg(F.min("own").alias("carried")))  # "allow" sorts before "block"
    carried = judged.join(decided, "component").select(F.col("node").alias("address"), "carried")
    own = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                        _address(F.col("url")).alias("address"))
           .withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules)))
    return (own.join(carried, "address", "left")
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", "carried", F.lit("allow")).alias("verdict")))
