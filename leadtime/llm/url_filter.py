"""URL filter: host and path rules, and a model for the URLs that no rule decides.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"

# (verdict, host, path): a rule fits its host, all subdomains and every path that starts with its own.
RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

NGRAMS = (3, 4, 5)
FEATURES = 1 << 18

# Words of sites that a text corpus does without: gambling, sex, pills, loans, fraud, malware, pirated copies, advertising.
UNWANTED = """
casino poker slots roulette blackjack jackpot betting bookmaker wager gambling lottery bingo
porn porno xxx sex sexy nude naked escort camgirls milf erotic fetish hookup adult
viagra cialis pharmacy pills steroids tramadol weightloss payday loans fastcash getrich
phishing malware spyware trojan keygen crack warez torrent cracked serials hacked
login-verify account-update free-prize winner-claim cheap-watches replica knockoff
spam clickbait adserver doubleclick popunder tracker banner affiliate clicks
"""
# Words of sites that people read.
ORDINARY = """
news weather library museum school university college science physics biology history geography
recipes cooking kitchen garden travel railway airport hospital doctor health nurse children family
books author poetry music concert theatre cinema film gallery painting photo design
football tennis cycling running swimming chess hiking mountain river ocean forest animals
linux python software developer database compiler network hardware engineer robotics
parliament council police justice court city village church charity volunteer museum
wiki encyclopedia dictionary language grammar translate journal magazine research archive
market bakery restaurant hotel furniture carpenter plumber electric insurance bank jobs career
blog forum support contact about community project open national local street house bridge winter summer
"""
# Where a word stands in a host or a path, next to an ordinary one.
FRAMES = (
    "https://www.{word}.com/", "https://{word}-{other}.com/{third}", "http://{other}{word}.net/index.html",
    "https://{word}{other}.org/{third}/{other}", "https://{third}.com/{word}/{other}", "http://{other}.{third}.info/{word}.php?id=1",
)


def starter_urls(spark: SparkSession) -> DataFrame:
    """The starter table (url, label; 1 for unwanted pages): every word in every frame."""
    ordinary = ORDINARY.split()
    n = len(ordinary)
    rows = [
        (frame.format(word=word, other=ordinary[(7 * i + 13 * j) % n], third=ordinary[(11 * i + 29 * j + 5) % n]), label)
        for label, words in ((1.0, UNWANTED.split()), (0.0, ordinary))
        for i, word in enumerate(words)
        for j, frame in enumerate(FRAMES)
    ]
    return spark.createDataFrame(rows, "url string, label double")


def host_of(url: Column) -> Column:
    """Lower-cased text between the first :// and the next /, ? or #; empty without ://."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def _ngrams() -> Column:
    """Every run of ``NGRAMS`` characters of host and path; the look-ahead moves on by one character at a time."""
    text = F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$"))
    return F.flatten(F.array(*(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in NGRAMS)))


def _parts(urls: DataFrame) -> DataFrame:
    return urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})


def trained(labelled: DataFrame) -> PipelineModel:
    """The model fitted to ``labelled`` (url, label), a small table."""
    steps = [HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True),
             LogisticRegression(regParam=0.001, maxIter=50)]
    return Pipeline(stages=steps).fit(_parts(labelled).withColumn("ngrams", _ngrams()))


def deciding_rule(rules=RULES) -> Column:
    """(rule, verdict) of the longest rule that fits host and path, else null."""
    fitting = F.lit(None)
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        fitting = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def url_verdicts(pages: DataFrame, labelled: DataFrame, rules=RULES, threshold: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, score, verdict) of every row of ``pages`` (page_id, url).

    ``score`` is the model's probability that the page is unwanted; it decides
    where ``rule`` is null. Null URLs and those without :// have an empty host
    and path. Repeated rows each return; other columns are ignored.
    """
    model = trained(labelled)
    parts = _parts(pages.select("page_id", F.col("url").cast("string"))).withColumn("ngrams", _ngrams())
    scored = model.transform(parts).withColumn("score", vector_to_array("probability")[1])
    scored = scored.withColumn("decided", deciding_rule(rules))
    by_model = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", F.col("decided.rule").alias("rule"), "score",
                         F.coalesce("decided.verdict", by_model).alias("verdict"))
