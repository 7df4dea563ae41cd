"""Filter web addresses: exact rules first, a character language model for all others.

The model counts, for accepted and for rejected addresses, how often each character of host and path
follows the one or two before it. Contexts of two characters fall back on shorter ones as far as they are
rare, and these on how often a character occurs in all addresses at hand. An address is rejected if its
log-likelihood ratio for each character, rejected against accepted, is over a threshold calibrated on
labelled examples that the counts left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Characters the model tells apart; all others count as one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0/.-_?=&%:#"
SYMBOLS = len(ALPHABET) + 1

#: Host and path prefix of each rule, and its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Labelled examples: names of sites, made up or shortened, some with a path.
ACCEPTED_NAMES = """
wikipedia/history guardian/world nytimes/business stackoverflow/questions python/library reuters/markets lemonde/culture spiegel/politik elpais/ciencia
geographic/animals britannica/biography arxiv/abstracts health-office/facts space-agency/missions university/research college/admissions
congress-library/collections natural-museum/exhibits weather-service/forecast art-museum/collection mozilla/docs gitlab/projects kernel/manual apache/foundation
postgres/docs debian/releases recipes/soup bread-baking/flour gardeners/plants hotel-guide/italy openstreetmap/about movies/reviews goodreads/books
gutenberg/ebooks sciencedaily/articles economist/leaders furniture/kitchen railway/timetable voyages/france umwelt/wissen societe/debat deportes/liga
heart-clinic/diseases academy/algebra statistics/course
village-library harbour-museum mountain-hiking school-orchestra river-fishing wood-working city-council family-doctor local-weather
bicycle-repair bird-watching home-cooking chess-club train-station street-market software-notes modern-history theatre-review
thenorth therein another weather-report garden-tools open-science public-transport children-hospital football-results daily-news
photo-archive language-course green-energy wine-tasting art-gallery small-business law-review history-podcast coffee-house
northern-lights travel-diary math-lessons teacher-forum breadandbutter flower-shop physics-lab running-shoes healthy-eating
""".split()
REJECTED_NAMES = """
casino-bonus/free-spins pokerwin/jackpot cheappills/buy-viagra xxxporn/sex-videos freeads/click-banner betwin/free-bets casinos/no-deposit slotmachine/win-cash
hotsex/cams pharmacy-pills/order-cheap adultcams/xxx pokerbets/bonus adclicks/popup spammer/mass-mails winbig/lottery sexshop/adult viagra-cialis/discount
trackers/pixel cracks/keygen followers/buy-likes fastcash/payday jackpots/claim-prize
online-casino casino-royal casino-slots best-casinos lucky-jackpot poker-cash free-poker slots-win bet-now sports-betting best-bets
freebet betting-tips gambling-win lottery-winner cheap-viagra buy-pills diet-pills pills-online cheap-meds adult-videos adult-chat
adult-dating free-porn porn-tube xxx-videos sexcams hot-sex-chat nude-girls escort-girls xxx-cams ads-server ad-click ads-popup
click-tracker track-ads adtracking banner-ads popup-ads spam-links spam-mails spamfarm link-farm seo-backlinks
buy-followers replica-watches payday-loans crypto-doubler bitcoin-win warez-cracks keygen-crack
""".split()
#: What stands before a name, after it, and in place of a missing path. Every example is learned in each
#: of these forms, so that the forms themselves say nothing.
FORMS = (("", ".example.com/en/", "12.html"), ("www.", ".example.org/", "de/7"), ("blog.", ".example.net/fr/", "301/"), ("m.", ".com/", "es/44"), ("www.", ".net/", ""))

#: The share of accepted examples that may lie over the threshold.
FALSE_ALARMS = 0.07


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of an address; both are empty without `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"(?s)^([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is the address's or a parent of it, and whose path starts the address's."""
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=lambda x: (len(x), x)):
        domain, slash, prefix = text.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + prefix))
        rule = F.when(fits, text).otherwise(rule)
    return rule


def character_cells(address: Column) -> Column:
    """For each character of an address a number that names it and the two before it."""
    folded = F.concat(F.lit("::"), F.translate(F.lower(address), "123456789", "000000000"))

    def code(at: Column) -> Column:
        # Characters outside the alphabet are at place 0.
        return F.position(F.substring(folded, at, F.lit(1)), F.lit(ALPHABET))

    places = F.when(F.length(address) > 0, F.sequence(F.lit(1), F.length(folded) - 2)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: code(at) * SYMBOLS**2 + code(at + 1) * SYMBOLS + code(at + 2))


def labelled_examples(spark: SparkSession, accepted: list[str] = ACCEPTED_NAMES, rejected: list[str] = REJECTED_NAMES) -> DataFrame:
    """Cells of every labelled example in every form, whether it is rejected, and whether it is set aside: every third name is."""

    def names(of: list[str], kind: bool) -> DataFrame:
        return spark.range(1).select(F.posexplode(F.split(F.lit(" ".join(of)), " ")).alias("number", "name"), F.lit(kind).alias("rejected"))

    site, path = F.substring_index("name", "/", 1), F.when(F.contains("name", F.lit("/")), F.substring_index("name", "/", -1))
    forms = F.array(*(F.concat(F.lit(before), site, F.lit(after), F.coalesce(path, F.lit(instead))) for before, after, instead in FORMS))
    return (names(accepted, False).unionAll(names(rejected, True)).select("rejected", (F.col("number") % 3 == 1).alias("set_aside"), F.explode(forms).alias("address"))
            .select("rejected", "set_aside", character_cells(F.col("address")).alias("cells")))


def character_shares(addresses: DataFrame) -> DataFrame:
    """One row with an array: how often each character occurs in all addresses, one occurrence added to each."""
    counts = addresses.select(F.explode("cells").alias("cell")).groupBy((F.col("cell") % SYMBOLS).cast("long").alias("id")).count()
    every = addresses.sparkSession.range(SYMBOLS).join(F.broadcast(counts), "id", "left").select("id", (F.coalesce("count", F.lit(0)) + 1).alias("n"))
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "n"))), lambda x: x["n"]).alias("n"), F.sum("n").alias("total")).select(
        F.transform("n", lambda n: n / F.col("total")).alias("shares"))


def log_ratios(examples: DataFrame, shares: DataFrame, smoothing: float = 5.0) -> DataFrame:
    """One row with an array: for each cell the log-likelihood ratio of its character, rejected to accepted.

    The chance of a character after two others leans on that after one, and this on its share of all
    characters, with the weight of `smoothing` places.
    """
    cells = examples.select("rejected", F.explode("cells").alias("cell")).groupBy("cell").agg(
        F.count_if("rejected").alias("bad"), F.count_if(~F.col("rejected")).alias("good"))
    pair, last, middle = F.expr(f"cell div {SYMBOLS}"), F.pmod("cell", F.lit(SYMBOLS**2)), F.pmod(F.expr(f"cell div {SYMBOLS}"), F.lit(SYMBOLS))
    grid = examples.sparkSession.range(SYMBOLS**3).withColumnRenamed("id", "cell").join(cells, "cell", "left").fillna(0)
    grid = grid.withColumn("share", F.element_at(shares.scalar(), (F.col("cell") % SYMBOLS + 1).cast("int")))
    for name in ("good", "bad"):
        def total(*keys: Column) -> Column:
            return F.sum(name).over(Window.partitionBy(*keys))

        shorter = (total(last) + smoothing * F.col("share")) / (total(middle) + smoothing)
        grid = grid.withColumn(f"p_{name}", (F.col(name) + smoothing * shorter) / (total(pair) + smoothing))
    ratio = F.struct("cell", F.log(F.col("p_bad") / F.col("p_good")).alias("ratio"))
    return grid.agg(F.transform(F.array_sort(F.collect_list(ratio)), lambda x: x["ratio"]).alias("ratios"))


def mean_ratio(cells: Column, ratios: Column) -> Column:
    """Log-likelihood ratio of an address for each of its characters; 0 for an empty one."""
    total = F.aggregate(cells, F.lit(0.0), lambda sum_, cell: sum_ + F.element_at(ratios, (cell + 1).cast("int")))
    return F.when(F.size(cells) > 0, total / F.size(cells)).otherwise(0.0)


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Judge the url of every row: page_id, host, path, rule, verdict (allow or block) and score.

    Rules decide first; the language model judges the rest by the score of their host and path. It learns
    from the labelled examples. A third of them calibrates the threshold with counts of the others; the scores
    then come from the counts of all. A null address has an empty host and path and is allowed. Repeated
    rows are judged one by one.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules), "cells": character_cells(F.concat("host", "path"))})
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    examples, shares = labelled_examples(pages.sparkSession), character_shares(judged)
    score = mean_ratio(F.col("cells"), F.col("ratios")).alias("score")
    threshold = (examples.where("set_aside and not rejected").withColumn("ratios", log_ratios(examples.where("not set_aside"), shares).scalar())
                 .select(score).agg(F.percentile("score", F.lit(1 - FALSE_ALARMS))))
    return (judged.withColumn("ratios", log_ratios(examples, shares).scalar()).select("*", score)
            .select("page_id", "host", "path", "rule", F.coalesce(verdict, F.when(F.col("score") > threshold.scalar(), "block").otherwise("allow")).alias("verdict"), "score"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on the address of every page."""
    return filter_urls(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url"))
