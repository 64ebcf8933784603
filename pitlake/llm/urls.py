"""URL filters: a hand-kept rule list, and for all other urls rules mined from labelled pages.

A listed rule names a host and a path prefix and holds for the host's subdomains too; the
longest that fits decides. Urls that no listed rule fits are judged by association rules: Spark's
FP-growth finds combinations of url tokens (host labels, path segments, query keys) that go with
bad pages, keeps those with enough support and confidence, and a url that holds all tokens of such a
combination is blocked. Combinations are looked up by one of their tokens, so a url only meets
the rules that share it.

FP-growth looks at all subsets of a url's tokens that are frequent, so it is spared those that cannot change
a verdict: tokens on too few bad pages for any rule, and tokens that are a rule by themselves. Tokens that
mostly occur on the same pages, such as a site's query keys, count as one item, which a url has if it has
any of them; else thirty such keys would make a billion subsets. They are told by the pages whose hashes are
smallest: two tokens have all SMALLEST of these in common with a probability that is their share of common
pages to that power. A rule that takes two tokens of one item to tell bad pages is not found.

Null urls and urls without ``://`` have an empty host and path and are allowed. Where labels show
no combination that is bad often and nearly always, none is mined and nothing more is blocked. Repeated rows
are judged alike, an empty table gives an empty result, and urls may have any number of tokens.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitlake import store

ALLOW, BLOCK = "allow", "block"
#: Verdict and rule (host, then path prefix).
LISTED = [(ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"), (BLOCK, "net/es/"),
          (BLOCK, "net/fr/")]
MARK = "bad"
MIN_PAGES = 20  # bad pages that a combination must be found on, however many are labelled
MIN_CONFIDENCE = 0.9
SMALLEST = 3


def host(url: Column) -> Column:
    raw = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(raw, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def listed_rule(host: Column, path: Column, listed: list[tuple[str, str]]) -> Column:
    """Verdict and text of the longest listed rule that fits, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(listed, key=lambda r: len(r[1])):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def query_keys(url: Column) -> Column:
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^?#]*\?([^#]*)", 1)
    return F.transform(F.split(query, "[&;]"), lambda x: F.substring_index(x, "=", 1))


def tokens(url: Column) -> Column:
    """Every host label, path segment and query key, digits alike."""
    def named(kind: str, parts: Column) -> Column:
        return F.transform(F.filter(parts, lambda x: x != ""), lambda x: F.concat(F.lit(kind), x))

    def alike(parts: Column) -> Column:
        return F.transform(parts, lambda x: F.regexp_replace(x, r"\d+", "0"))

    return F.array_sort(F.array_distinct(F.concat(
        named("host:", F.split(host(url), r"\.")), named("path:", alike(F.split(path(url), "/"))),
        named("query:", alike(query_keys(url))))))


def weigh_tokens(labelled: DataFrame) -> DataFrame:
    """``token, item, alone`` of tokens on enough bad pages. Tokens that mostly occur on the same pages
    share an item; ``alone``: nearly all of the token's pages are bad.

    ``labelled``: columns id, tokens and bad."""
    page, same = F.xxhash64("id", "tokens"), [f"page_{i}" for i in range(SMALLEST)]
    return (labelled.select("bad", page.alias("page"), F.explode("tokens").alias("token"))
            .groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"),
                                  *[F.min(F.xxhash64("page", F.lit(i))).alias(c) for i, c in enumerate(same)])
            .where(F.col("n_bad") >= MIN_PAGES)
            .withColumn("alone", F.col("n_bad") >= MIN_CONFIDENCE * F.col("n"))
            .groupBy(same).agg(F.min("token").alias("item"), F.collect_list(F.struct("token", "alone")).alias("t"))
            .select("item", F.inline("t")).select("token", "item", "alone"))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """``key, needs``: combinations of items that go with bad pages.

    ``labelled``: columns items and bad. ``key`` is the item under which a rule is looked up."""
    baskets = store.write_table(
        labelled.select(F.when(F.col("bad"), F.array_append("items", F.lit(MARK)))
                        .otherwise(F.col("items")).alias("items")), "url_baskets")
    # Half a page less, as the share times the number of baskets is rounded up.
    least = min(1.0, (MIN_PAGES - 0.5) / max(1, baskets.count()))
    model = FPGrowth(itemsCol="items", minSupport=least, minConfidence=MIN_CONFIDENCE).fit(baskets)
    return (model.associationRules.where(F.col("consequent") == F.array(F.lit(MARK)))
            .select(F.element_at("antecedent", -1).alias("key"), F.col("antecedent").alias("needs")))


def judge_urls(pages: DataFrame, labels: DataFrame, listed: list[tuple[str, str]] = LISTED) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (page_id, url).

    ``labels``: id, bad (boolean) of some pages; a page with several labels is bad if one says so."""
    seen = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                        tokens(F.col("url")).alias("tokens"))
    seen = seen.select("*", listed_rule(F.col("host"), F.col("path"), listed).alias("by"),
                       "tokens")
    truth = labels.dropna().groupBy("id").agg(F.max("bad").alias("bad"))
    labelled = store.write_table(
        seen.join(truth, seen["page_id"] == truth["id"]).select("id", "tokens", "bad"), "url_labels")
    weighed = store.write_table(weigh_tokens(labelled), "url_tokens")
    # Urls with the same tokens share a verdict: each token set is looked up once.
    sets = store.write_table(
        seen.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(weighed, "token")
        .groupBy("tokens").agg(F.collect_set(F.when(~F.col("alone"), F.col("item"))).alias("items"),
                               F.max("alone").alias("alone")), "url_token_sets")
    rules = store.write_table(mine_rules(labelled.join(sets, "tokens").select("items", "bad")), "url_rules")
    combined = (sets.where("not alone").select("tokens", "items", F.explode("items").alias("key")).join(rules, "key")
                .where(F.size(F.array_except("needs", "items")) == 0).select("tokens"))
    caught = store.write_table(
        combined.union(sets.where("alone").select("tokens")).distinct().withColumn("caught", F.lit(True)),
        "url_token_sets_blocked")
    return (seen.join(caught, "tokens", "left")
            .select("page_id", "host", "path", F.col("by.rule").alias("rule"),
                    F.coalesce(F.col("by.verdict"), F.when(F.col("caught"), BLOCK), F.lit(ALLOW)).alias("verdict")))
