"""Allow or block URLs by rules, and by the words in host and path where no rule fits.

Host names run words together. A unigram model over the words of the crawled pages splits them: of all ways to
cut a name, Viterbi picks the likeliest. Multinomial naive Bayes then scores the words of host and path. It
learns from the crawl: its first class are URLs that hold a word of a short list of unwanted topics, or whose page
is about these topics; the others are its second. So it also learns names that no list holds from the pages behind
them, and blocks further URLs with such names whatever their own page says.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.llm.steps import map_batches, saved

#: Words of topics that a training corpus leaves out.
UNWANTED = ("adult", "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "malware", "phishing",
            "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx")
#: A page is about unwanted topics if it holds so many of their words, and such a share of all its words.
LEAST_TOPIC_WORDS = 3
LEAST_TOPIC_SHARE = 0.02
#: Log odds from which the words block a URL.
LEAST_ODDS = 0.0

_NAMES = r"[a-z]+|[0-9]+"
#: Letters from each place of a name that are joined with the words; longer words join by their first letters.
_WINDOW = 20
#: Log odds that an unknown part loses with each letter.
_UNKNOWN_LETTER = 2.5


def _host(url: Column) -> Column:
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _path(url: Column) -> Column:
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return F.regexp_extract(F.coalesce(rest, F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def best_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns host and path, or null.

    A rule is a host and the beginning of a path, like example.net/en/; it fits the host and its subdomains."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))) & F.startswith(F.col("path"), F.lit(slash + path))
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def split_names(names: DataFrame, texts: DataFrame) -> DataFrame:
    """Cut each name (name: a run of letters) into its likeliest words: name, words.

    `texts` (text) gives the counts; words may have any length. Only the parts of names are counted, by joins on
    the part, so no word list is sent around. The rows of a name hold its digest and a few letters each, so work
    grows with its length. An unseen part costs more for each letter."""
    counts = texts.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]+"), F.lit(0))).alias("part")).groupBy("part").agg(
        F.count("*").alias("n"))
    counts = saved(counts, "url-words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"))
    listed = F.broadcast(names.sparkSession.createDataFrame([(w, 0) for w in UNWANTED], "part string, n long"))
    counts = counts.unionByName(listed).groupBy("part").agg(F.sum("n").alias("n"))

    names = names.withColumn("id", F.md5("name"))
    windows = F.regexp_extract_all("name", F.lit(f"(?=(.{{1,{_WINDOW}}}))"), F.lit(1))
    windows = names.select("id", windows.alias("windows")).select("id", F.posexplode("windows").alias("start", "window"))
    parts = F.transform(F.sequence(F.lit(1), F.length("window")), lambda size: F.substring(F.col("window"), F.lit(1), size))
    short = windows.select("id", "start", F.explode(parts).alias("part")).join(counts.where(F.length("part") <= _WINDOW), "part")
    # Whether a long word goes on like the name shows once both are together.
    longer = counts.where(F.length("part") > _WINDOW).withColumn("window", F.substring("part", 1, _WINDOW))
    found = short.select("id", "start", "part", "n").unionByName(
        windows.join(longer, "window").select("id", "start", "part", "n")).groupBy("id").agg(
        F.collect_list(F.struct("start", "part", "n")).alias("known"))
    rows = names.join(found, "id", "left").crossJoin(F.broadcast(total))

    def job(batches):
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("name", "known", "total")]
            yield {"name": columns[0], "words": [
                cut(name, {(k["start"], len(k["part"])): k["n"] for k in known or [] if name.startswith(k["part"], k["start"])}, total)
                for name, known, total in zip(*columns, strict=True)]}

    return map_batches(rows, job, "name string, words array<string>")


def cut(name: str, counts: dict[tuple[int, int], int], total: int) -> list[str]:
    """The likeliest words of a name by Viterbi. `counts`: of the parts that are words, by place and length."""
    ending: dict[int, list[tuple[int, int]]] = {}
    for (start, size), n in counts.items():
        ending.setdefault(start + size, []).append((start, n))
    any_word = math.log(total + 10)
    best: list[tuple[float, int]] = [(0.0, 0)]
    # The likeliest way in which an unknown part reaches up to here, and where that part starts.
    unknown = (-math.inf, 0)
    for end in range(1, len(name) + 1):
        odds, start = max(unknown, (best[end - 1][0] - any_word, end - 1))
        unknown = (odds - _UNKNOWN_LETTER, start)
        # A listed word that no page has counts as a rare one.
        best.append(max([unknown, *((best[start][0] + math.log(max(n, 3)) - any_word, start) for start, n in ending.get(end, []))]))
    out, end = [], len(name)
    while end:
        out.append(name[best[end][1]:end])
        end = best[end][1]
    return out[::-1]


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge the url of every row of `pages` (page_id, url, html): page_id, host, path, rule, verdict, odds.

    `rules` maps a host and path beginning to allow or block; the longest that fits decides. Without one the
    words decide: verdict is block if their log odds reach LEAST_ODDS. The top-level name and numbers aren't
    counted as words, and a word counts once a URL. If no URL is of the first class, words block nothing. Null
    urls and those without :// have an empty host and path, no words, and are allowed. Repeated rows are each
    judged, and count once when the words are learnt. Null pages have no text; other columns are left out."""
    parts = pages.select("page_id", _host(F.col("url")).alias("host"), _path(F.col("url")).alias("path"), "html")
    parts = parts.withColumn("id", F.md5(F.concat("host", "path")))
    rows = parts.drop("html")
    text = F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), "<[^>]*>", " "))
    n_topic = F.regexp_count("text", F.lit(rf"\b({'|'.join(UNWANTED)})\b"))
    about = (n_topic >= LEAST_TOPIC_WORDS) & (n_topic >= LEAST_TOPIC_SHARE * F.regexp_count("text", F.lit(r"\b\w")))
    topics = parts.select("id", text.alias("text")).groupBy("id").agg(F.max(about).alias("about"))

    named = F.regexp_replace("host", r"\.[^.]*$", "")
    names = F.filter(F.regexp_extract_all(F.concat_ws("/", named, F.lower("path")), F.lit(_NAMES), F.lit(0)), lambda n: n.rlike("^[a-z]"))
    tokens = saved(rows.select("id", names.alias("names")).dropDuplicates(["id"]).select("id", F.explode("names").alias("name")), "url-words")
    words = split_names(tokens.select("name").distinct(), parts.select(text.alias("text")))
    tokens = saved(tokens.join(words, "name").select("id", F.explode("words").alias("word")).distinct(), "url-words")

    unwanted = F.col("word").isin(*UNWANTED)
    classes = tokens.groupBy("id").agg(F.max(unwanted).alias("listed")).join(topics, "id").select(
        "id", (F.col("listed") | F.col("about")).alias("bad"))
    classes = saved(classes, "url-classes")
    counts = tokens.join(classes, "id").groupBy("word").agg(
        F.count_if("bad").alias("n_bad"), F.count_if(~F.col("bad")).alias("n_good"))
    sums = counts.agg(F.sum("n_bad").alias("all_bad"), F.sum("n_good").alias("all_good"), F.count("*").alias("n_words"))
    prior = classes.agg(F.when(F.count_if("bad") > 0, F.log((F.count_if("bad") + 1) / (F.count_if(~F.col("bad")) + 1))).alias("prior"))
    weight = F.log((F.col("n_bad") + 1) / (F.col("all_bad") + F.col("n_words"))) - F.log((F.col("n_good") + 1) / (F.col("all_good") + F.col("n_words")))
    weights = counts.crossJoin(F.broadcast(sums)).select("word", weight.alias("weight"))
    scores = tokens.join(weights, "word").groupBy("id").agg(F.sum("weight").alias("weight")).crossJoin(
        F.broadcast(prior)).select("id", (F.col("weight") + F.col("prior")).alias("odds"))

    verdicts = F.create_map(*[F.lit(x) for rule in rules.items() for x in rule]) if rules else F.lit(None).cast("map<string,string>")
    return rows.withColumn("rule", best_rule(rules)).join(scores, "id", "left").select(
        "page_id", "host", "path", "rule", F.coalesce(F.try_element_at(verdicts, F.col("rule")), F.when(
            F.col("odds") >= LEAST_ODDS, "block").otherwise("allow")).alias("verdict"), "odds")
