"""Fetches linked pages from an API, all chains at once.

The caller supplies what answers a request: a function from a table of requests
``(url, attempt)`` to a table of answers ``(url, attempt, resource, page_id,
fetched_at, http_status, body)``.  Over a network that is a ``mapInPandas`` around
an HTTP client, so requests run in parallel in the tasks.  An answerer may give
later attempts as well, and may run ahead along next links; answers to urls that
nothing links to are left out.

The crawl goes in rounds.  Each one stores its answers with their bodies before
the next frontier is drawn from them, so a lost executor repeats no request that
was answered.  Chains answered ahead are followed by doubling their steps: a chain
of ``L`` pages takes about ``log2(L)`` joins rather than ``L`` rounds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitstar.sources.pages import parsed_pages
from pitstar.sources.sinks import fresh_location, shared_folder

Answerer = Callable[[DataFrame], DataFrame]

ANSWER_COLUMNS = ("url", "attempt", "resource", "page_id", "fetched_at", "http_status", "body")


def replayed(pages: DataFrame) -> Answerer:
    """An answerer that plays stored fetches: the n-th request for a url gets its n-th fetch.

    It runs ahead: a request also brings the fetches of every url that differs
    from its own only behind ``$skiptoken``.
    """
    nth = F.row_number().over(Window.partitionBy("url").orderBy("fetched_at", "page_id"))

    def chain(url: str):
        return F.regexp_replace(url, r"[?&]\$skiptoken=.*$", "")

    stored = pages.select("*", nth.alias("attempt"), chain("url").alias("chain"))

    def answer(requests: DataFrame) -> DataFrame:
        asked = requests.groupBy(chain("url").alias("chain")).agg(F.lit(True).alias("asked"))
        return stored.join(asked, "chain", "left_semi").select(*ANSWER_COLUMNS)

    return answer


def settled(answers: DataFrame) -> DataFrame:
    """One row per url: its first usable answer, or its last one if none is; ``attempts`` counts the answers up to it."""
    judged = parsed_pages(answers)
    order = Window.partitionBy("url").orderBy(F.col("usable").desc(), F.when(F.col("usable"), F.col("attempt")), F.col("attempt").desc())
    last = judged.withColumn("__rn", F.row_number().over(order)).where("__rn = 1")
    return last.select(
        "url",
        "resource",
        F.col("attempt").cast("int").alias("attempts"),
        "page_id",
        "http_status",
        "usable",
        F.when(F.col("usable"), F.size("records")).cast("long").alias("records"),
        F.when(F.col("usable"), F.col("next_url")).alias("next_url"),
    )


def reachable(links: DataFrame, starts: DataFrame) -> DataFrame:
    """Urls that can be reached from ``starts (url)`` along ``links (url, next_url)``, starts included."""
    reached = starts.select("url").distinct().checkpoint()
    jump = links.where("next_url is not null").select("url", "next_url").checkpoint()
    known = reached.count()
    while known:
        reached = reached.union(jump.join(reached, "url", "left_semi").select("next_url")).distinct().checkpoint()
        count = reached.count()
        if count == known:
            break
        known = count
        jump = jump.join(jump.select(F.col("url").alias("next_url"), F.col("next_url").alias("beyond")), "next_url").select("url", F.col("beyond").alias("next_url")).checkpoint()
    return reached


def crawl(spark: SparkSession, starts: DataFrame, answer: Answerer, children: Callable[[DataFrame], DataFrame] | None = None, path: str | None = None) -> str:
    """Fetches ``starts (url)``, all that their usable pages link to, and what ``children`` names.

    ``children`` takes the usable answers of a round and gives more urls to
    request.  A url is requested until an answer is usable or none comes.
    Returns the path of the stored result: ``pages`` holds every answer with its
    body, ``urls`` the state of each answered url.
    """
    path = path or fresh_location(spark, "crawl")
    shared_folder(spark)
    asked = starts.select("url").distinct()
    frontier = asked.withColumn("attempt", F.lit(1)).checkpoint()
    requested, rounds = frontier, 0
    while not frontier.isEmpty():
        answer(frontier).select(*ANSWER_COLUMNS).write.parquet(f"{path}/answers/round={rounds}")
        # Answers given ahead in several rounds are equal.
        answers = spark.read.parquet(f"{path}/answers").drop("round").dropDuplicates(["url", "attempt"])
        settled(answers).write.parquet(f"{path}/states/round={rounds}")
        states = spark.read.parquet(f"{path}/states/round={rounds}")
        wanted = reachable(states, asked)
        if children:
            new = answers.join(states.where("usable").select("url", F.col("attempts").alias("attempt")), ["url", "attempt"]).join(wanted, "url", "left_semi")
            asked = asked.union(children(new).select("url")).distinct().checkpoint()
            wanted = reachable(states, asked)
        # Urls without an answer were either just found or had none coming.
        open_urls = wanted.join(states.select("url", "attempts", "usable"), "url", "left").where("usable is null or not usable")
        following = open_urls.select("url", (F.coalesce("attempts", F.lit(0)) + 1).alias("attempt"))
        frontier = following.join(requested, ["url", "attempt"], "left_anti").checkpoint()
        requested = requested.union(frontier)
        rounds += 1
    if not rounds:
        answer(frontier).select(*ANSWER_COLUMNS).write.parquet(f"{path}/pages")
        settled(spark.read.parquet(f"{path}/pages")).write.parquet(f"{path}/urls")
        return path
    states.join(wanted, "url", "left_semi").write.parquet(f"{path}/urls")
    urls = spark.read.parquet(f"{path}/urls")
    answers.join(urls.select("url", "attempts"), "url").where("attempt <= attempts").select(*ANSWER_COLUMNS).write.parquet(f"{path}/pages")
    return path
