"""The pages a live load asks for, in its order, and what is new on each.

The load searches repositories page by page until one is empty.  Then it goes
through the repositories found and asks for the commit pages of each, again
until one is empty, and for one page of issues.  A commit that several
repositories share counts for the first of them.

A host answers a DataFrame of request groups (seq, endpoint, owner, repo,
language, num_repos, max_pages): one group for the search, then one for the
commits and one for the issues of every repository.  It returns a row for every
page it was asked for, the empty one at the end included: seq, page and items,
an array of (key, owner, name) without repeats; only repositories have an owner
and a name.
:class:`StoredHost` answers from stored tables and :class:`LiveHost` from the
code host.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.operators.ranking import cumulative_before, global_rank
from repopulse.session import cut_lineage, shared_root
from repopulse.sources import api, fetch

GROUP = "seq long, endpoint string, owner string, repo string, language string, num_repos long, max_pages long"
NO_ITEMS = "array<struct<key: string, owner: string, name: string>>"


class Host(Protocol):
    def search(self, groups: DataFrame) -> DataFrame: ...

    def activity(self, groups: DataFrame) -> DataFrame: ...


def _item(key: Column, owner: Column | None = None, name: Column | None = None) -> Column:
    missing = F.lit(None).cast("string")
    return F.struct(key.cast("string").alias("key"), (missing if owner is None else owner).alias("owner"), (missing if name is None else name).alias("name"))


def _paged(ranked: DataFrame, per_page: int, *by: str) -> DataFrame:
    """Items (item, before) put on pages; ``before`` counts the items of the group in front."""
    page = (F.expr(f"before div {per_page}") + 1).cast("int").alias("page")
    sorted_items = F.transform(F.sort_array(F.collect_list(F.struct("before", "item"))), lambda i: i["item"])
    return ranked.groupBy(*by, page).agg(sorted_items.alias("items"))


class StoredHost:
    """Answers from stored tables as the code host would: pages hold 100 repositories or commits, or 50 issues."""

    def __init__(self, raw_repos: DataFrame, raw_commits: DataFrame, commit_fetches: DataFrame, raw_issues: DataFrame):
        self.repos, self.issues = raw_repos, raw_issues
        self.commits = raw_commits.select("repo_name", "sha").union(commit_fetches.select("repo_name", "sha")).distinct()

    def activity(self, groups: DataFrame) -> DataFrame:
        return self._commits(groups).unionByName(self._issues(groups))

    @staticmethod
    def _with_last(groups: DataFrame, pages: DataFrame) -> DataFrame:
        """``pages`` (seq, page, items) and, for each group without a limit before it, the empty page that ends it."""
        ends = groups.join(pages.groupBy("seq").agg(F.max("page").alias("full")), "seq", "left")
        last = (F.coalesce("full", F.lit(0)) + 1).cast("int")
        empty = ends.where(F.col("max_pages").isNull() | (last <= F.col("max_pages"))).select("seq", last.alias("page"), F.array().cast(NO_ITEMS).alias("items"))
        return pages.unionByName(empty)

    def search(self, groups: DataFrame) -> DataFrame:
        asked = groups.select("seq", "num_repos", F.lower("language").alias("wanted"))
        found = self.repos.join(F.broadcast(asked), F.lower("language") == F.col("wanted")).select("seq", "num_repos", "stars", "id", _item(F.col("id"), F.col("owner"), F.col("name")).alias("item"))
        ranked = cumulative_before(found.withColumn("one", F.lit(1)), ["seq"], [F.col("stars").desc_nulls_last(), F.col("id")], "one", "before")
        within = ranked.where(F.col("num_repos").isNull() | (F.col("before") < F.col("num_repos")))
        pages = _paged(within, api.SEARCH_MAX_PER_PAGE, "seq", "num_repos")
        # the search ends once it has the wanted number, else with an empty page
        full = pages.groupBy("seq", "num_repos").agg(F.sum(F.size("items")).alias("n")).where("n >= num_repos").select("seq")
        open_ended = groups.join(full, "seq", "left_anti")
        pages = pages.drop("num_repos")
        return pages.join(full, "seq", "left_semi").unionByName(self._with_last(open_ended, pages.join(full, "seq", "left_anti")))

    def _commits(self, groups: DataFrame) -> DataFrame:
        asked = groups.where("endpoint = 'commits'")
        named = self.commits.join(asked.select(F.col("repo").alias("repo_name")).distinct(), "repo_name", "left_semi")
        ranked = cumulative_before(named.withColumn("one", F.lit(1)), ["repo_name"], [F.col("sha")], "one", "before")
        pages = _paged(ranked.withColumn("item", _item(F.col("sha"))), api.COMMITS_PER_PAGE, "repo_name")
        held = asked.join(pages, F.col("repo") == F.col("repo_name")).where("max_pages is null or page <= max_pages")
        return self._with_last(asked, held.select("seq", "page", "items"))

    def _issues(self, groups: DataFrame) -> DataFrame:
        asked = groups.where("endpoint = 'issues'")
        newest = F.row_number().over(Window.partitionBy("repo_name").orderBy(F.col("id").desc()))
        top = self.issues.select("repo_name", "id").withColumn("before", newest - 1).where(F.col("before") < api.ISSUES_PER_PAGE)
        pages = _paged(top.withColumn("item", _item(F.col("id"))), api.ISSUES_PER_PAGE, "repo_name")
        answers = asked.join(pages.drop("page"), F.col("repo") == F.col("repo_name"), "left")
        return answers.select("seq", F.lit(1).alias("page"), F.coalesce("items", F.array().cast(NO_ITEMS)).alias("items"))


class LiveHost:
    """Answers with what the code host returns, fetched and retried by :func:`fetch.fetch_pages`."""

    def __init__(self, transport_factory: Callable[[], fetch.Transport], partitions: int, **fetching):
        self.factory, self.partitions, self.fetching = transport_factory, partitions, fetching

    def search(self, groups: DataFrame) -> DataFrame:
        return self.activity(groups)

    def activity(self, groups: DataFrame) -> DataFrame:
        requests = groups.withColumn("run_id", F.lit(0).cast("long")).withColumn("num_repos", F.coalesce("num_repos", F.lit(2**31 - 1)))
        attempts = fetch.fetch_pages(requests.withColumn("max_pages", F.coalesce("max_pages", F.lit(2**31 - 1))), self.factory, self.partitions, **self.fetching)
        # the attempts are written before they are used, so that no page is fetched twice
        answers = api.resolve_attempts(cut_lineage(attempts))
        repos = F.from_json("body", "items array<struct<id: long, name: string, owner: struct<login: string>>>")["items"]
        found = F.transform(repos, lambda r: _item(r["id"], r["owner"]["login"], r["name"]))
        commits = F.transform(F.from_json("body", "array<struct<sha: string>>"), lambda c: _item(c["sha"]))
        issues = F.transform(F.from_json("body", "array<struct<id: long>>"), lambda i: _item(i["id"]))
        items = F.when(F.col("endpoint") == "search", found).when(F.col("endpoint") == "commits", commits).otherwise(issues)
        seq = F.shiftright("request_id", fetch.PAGE_BITS).alias("seq")
        return answers.select(seq, "page", F.array_distinct(F.coalesce(items, F.array().cast(NO_ITEMS))).alias("items"))


def requested_pages(spark: SparkSession, host: Host, language: str, num_repos: int | None = None, max_commit_pages: int | None = None) -> DataFrame:
    """One row per request of a load, numbered in the loader's order, with its items and how many no earlier page of its endpoint had."""
    shared_root(spark)
    search = spark.createDataFrame([(0, "search", None, None, language, num_repos, None)], GROUP)
    found = cut_lineage(host.search(search))
    listed = found.select("page", F.posexplode("items").alias("at", "item")).select("page", "at", "item.owner", F.col("item.name").alias("repo"))
    if num_repos is not None:
        listed = listed.orderBy("page", "at").limit(num_repos)
    ranked = global_rank(listed, [F.col("page"), F.col("at")], "no")
    parts = F.explode(F.array(F.struct((2 * F.col("no") - 1).alias("seq"), F.lit("commits").alias("endpoint")), F.struct((2 * F.col("no")).alias("seq"), F.lit("issues").alias("endpoint"))))
    limit = F.when(F.col("part.endpoint") == "commits", F.lit(max_commit_pages)).cast("long")
    groups = ranked.withColumn("part", parts).select(
        "part.*", "owner", "repo", F.lit(None).cast("string").alias("language"), F.lit(None).cast("long").alias("num_repos"), limit.alias("max_pages")
    )
    groups = cut_lineage(groups)
    pages = cut_lineage(found.unionByName(host.activity(groups)).join(groups.unionByName(search).select("seq", "endpoint", "owner", "repo"), "seq"))

    keys = pages.select("endpoint", "seq", "page", F.explode("items.key").alias("key"))
    first = keys.groupBy("endpoint", "key").agg(F.min(F.struct("seq", "page")).alias("at"))
    new = first.groupBy("at.seq", "at.page").agg(F.count(F.lit(1)).alias("new_items"))
    counted = pages.withColumn("items", F.size("items").cast("long")).join(new, ["seq", "page"], "left").na.fill(0, ["new_items"])
    numbered = global_rank(counted, [F.col("seq"), F.col("page")], "request_no")
    return numbered.select("request_no", "endpoint", "owner", "repo", "page", "items", "new_items")
