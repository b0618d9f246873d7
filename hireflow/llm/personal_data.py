"""Find personal data, and the words that would still give a removed value away.

Values (email and IP addresses, card and phone numbers) are found by pattern. Removing them is not enough when
a word next to them occurs with the same person only: whoever knows the word knows the value. How much a word
tells about a value is their pointwise mutual information over the corpus, against the information content of
the value itself. A word that gives away nearly all of it is removed, one that gives away much is generalised.

Everything is DataFrame and SQL functions. The patterns never try a run of characters from each of its
characters again, so very long runs cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.llm.steps import saved

KINDS = ("email", "ip", "card", "phone")

_NAME = r"A-Za-z0-9._%+\-"
#: Equal in what they find to, in this order:
#:   [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#:   [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#:   [0-9]([\x20-]?[0-9])+
#:   \+[0-9][\x20().0-9-]+[0-9]
#: \G is where the last match ended; a match can begin there or at the first character of a run.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_NAME}]))[{_NAME}]++@[A-Za-z0-9\-]++(?:\.[A-Za-z0-9\-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20\-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9\-]+[0-9]",
}
#: The surroundings of a value are so many terms on each side, however long they are. Other values count as terms.
REACH = 8
#: A word that stands beside a value in so many different texts is judged by that value alone. With fewer, it also
#: has to stand beside some value of the same kind in this share of its documents.
LEAST_TEXTS, LEAST_BESIDE = 4, 0.5
#: Shares of a value's information content from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95

#: Names, words and numbers, also joined by underscores as in user names.
_WORD = r"[\p{L}\p{M}\p{N}]++(?:_++[\p{L}\p{M}\p{N}]++)*+"
#: Stand around the name of a value in a text whose values are replaced. Both are characters without a meaning.
_OPEN, _CLOSE = "\ue000", "\ue001"


def _bind(value: Column, use) -> Column:
    """`use(value)` with the value computed once, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check: from the right, every second one counts double, 9 less over 9."""
    counted = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1)))
    return F.aggregate(counted, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return F.length(_digits(match)).between(13, 19) & _luhn(F.substring(_digits(match), 1, 19))
    return F.length(_digits(match)).between(9, 15)


def _running(numbers: Column, add=lambda a, b: a + b) -> Column:
    """Running totals of an array, each element included.

    Every pass adds to each element the one that is 1, 2, 4 ... places before it, so very long arrays take few
    passes. Appending totals one by one would copy the array for each."""
    total = lambda all_numbers: F.aggregate(
        F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda step: step < F.size(all_numbers)), all_numbers,
        lambda sums, step: F.transform(sums, lambda x, i: F.coalesce(add(x, F.get(sums, i - step)), x)))
    return _bind(numbers, total)


def _parts(text: Column, pattern: str) -> Column:
    """The text cut after each match of the pattern: an array of gap and value. Behind the last match, value is null."""
    return F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda g, v: F.struct(
        g.alias("gap"), v.alias("value")))


def _spans(text: Column, pattern: str) -> Column:
    """Where the pattern matches: an array of start, end (in characters) and value, left to right."""
    ends = lambda parts: _running(F.transform(parts, lambda x: F.length(x["gap"]) + F.length(x["value"])))
    places = lambda parts: F.zip_with(parts, ends(parts), lambda x, end: F.struct(
        (end - F.length(x["value"])).alias("start"), end.alias("end"), x["value"].alias("value")))
    found = _bind(F.filter(_parts(text, pattern), lambda x: x["value"].isNotNull()), places)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _valid_spans(kind: str) -> Column:
    return F.filter(_spans(F.col("text"), PATTERNS[kind]), lambda s: _valid(kind, s["value"]))


def find_values(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) with an array column for each of KINDS: start, end and value of what it holds.

    Matches are leftmost and don't overlap within a kind. Those that fail the kind's check are dropped: parts
    of an IP address are at most 255, a card has 13 to 19 digits and passes the Luhn check, a phone number has
    9 to 15 digits."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text")).select("doc_id", "text", *[
        _valid_spans(k).alias(k) for k in KINDS])


def _words(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower)


def _replaced(fill) -> Column:
    """The column text with `fill(kind, value)` in place of its values.

    Kinds are replaced one after another, the longer ones first: what lies inside an address is no number any more."""
    def replace(kind: str):
        new = lambda v: F.when(_valid(kind, v), fill(kind, v)).otherwise(v)
        return lambda text: F.when(F.size(kind) > 0, F.array_join(F.transform(_parts(text, PATTERNS[kind]), lambda x: F.concat(
            x["gap"], F.coalesce(new(x["value"]), F.lit("")))), "")).otherwise(text)

    text = F.col("text")
    for kind in ("email", "ip", "phone", "card"):
        text = _bind(text, replace(kind))
    return text


def _blanked() -> Column:
    """The text with spaces in place of its values, so that all places stay."""
    return _replaced(lambda kind, value: F.repeat(F.lit(" "), F.length(value)))


def _named(kind: str, value: Column) -> Column:
    """A term that stands for a value: its kind and a hash in letters, so that no pattern finds anything in it."""
    name = F.translate(F.lower(F.hex(F.xxhash64(F.lower(value)))), "0123456789", "ghijklmnop")
    return F.concat(F.lit(f" {_OPEN}{kind}:"), name, F.lit(f"{_CLOSE} "))


def _surroundings() -> Column:
    """What stands side by side in the column text: an array of different keys.

    "kind:name" is a value, "kind:name word" a value with a term around it, and "kind word" a term around any value of
    that kind."""
    text = _replaced(_named)
    terms = F.transform(F.regexp_extract_all(text, F.lit(f"{_OPEN}[a-z]++:[a-z]++{_CLOSE}|{_WORD}"), F.lit(0)), F.lower)
    is_value = lambda term: F.startswith(term, F.lit(_OPEN))
    beside = F.array(*[F.lit(k) for k in range(-REACH, REACH + 1) if k])

    def keys(all_terms: Column) -> Column:
        around = lambda i: F.filter(F.transform(beside, lambda k: F.get(all_terms, i + k)), lambda w: ~is_value(w))
        of_value = lambda term, words: _bind(F.translate(term, _OPEN + _CLOSE, ""), lambda v: F.concat(
            F.array(v), F.transform(words, lambda w: F.concat_ws(" ", v, w)),
            F.transform(words, lambda w: F.concat_ws(" ", F.substring_index(v, ":", 1), w))))
        return F.flatten(F.transform(all_terms, lambda term, i: F.when(is_value(term), of_value(term, around(i))).otherwise(
            F.array().cast("array<string>"))))

    return F.array_distinct(_bind(terms, keys))


def revealing_words(held: DataFrame, documents: DataFrame) -> DataFrame:
    """Words that give a value away: value, word and share (of the value's information content).

    `held` has a row per document with values: text_hash and keys, what stands side by side in it. `documents` gives
    all texts. With N documents, n(v) of them with the value, n(w) with the word and n(v, w) with both side by side, the
    share is log(N n(v, w) / (n(v) n(w))) / log(N / n(v)).

    Most values stand in one text only, where chance can put any rare word beside them. What the word does
    elsewhere tells them apart: see LEAST_BESIDE. All are grouped counts over the whole corpus."""
    head, word = F.substring_index("key", " ", 1), F.when(F.instr("key", " ") > 0, F.substring_index("key", " ", -1))
    is_value = F.instr(head, ":") > 0
    counts = saved(held.select("text_hash", F.explode("keys").alias("key")).groupBy("key").agg(
        F.count("*").alias("n"), F.count_distinct("text_hash").alias("n_texts")).select(
        F.substring_index(head, ":", 1).alias("kind"), F.when(is_value, head).alias("value"), word.alias("word"), "n", "n_texts"), "personal-data")
    both = counts.where("value is not null and word is not null").withColumnRenamed("n", "n_both")
    values = counts.where("word is null").select("value", F.col("n").alias("n_value"))
    beside = counts.where("value is null").select("kind", "word", F.col("n").alias("n_beside"))
    total = F.broadcast(documents.agg(F.count("*").alias("n")))
    # Common words drop out before they meet their many values.
    words = documents.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    rare = saved(words.join(both.groupBy("word").agg(F.max("n_both").alias("most")), "word").crossJoin(total).where(
        F.col("n_word") <= F.col("most") * F.pow("n", F.lit(1 - GENERALISE)) * 1.001).drop("most"), "personal-data")
    share = F.log(F.col("n") * F.col("n_both") / (F.col("n_value") * F.col("n_word"))) / F.log(F.col("n") / F.col("n_value"))
    return both.join(rare, "word").join(values, "value").where("n > n_value").withColumn("share", share).where(
        F.col("share") >= GENERALISE).join(beside, ["kind", "word"]).where(
        (F.col("n_texts") >= LEAST_TEXTS) | (F.col("n_beside") >= LEAST_BESIDE * F.col("n_word"))).select("value", "word", "share")


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text, with the words that give it away.

    Takes doc_id and text of `docs` and returns a row per document: doc_id, text, the arrays of KINDS (start,
    end, value) and words (start, end, value, action: generalise or remove). Places count characters, ends are
    exclusive. Null and empty texts hold nothing. Rows that are equal in doc_id and text have equal results."""
    found = saved(find_values(docs), "personal-data")
    no_words = F.array().cast("array<struct<start:int,end:int,value:string,action:string>>")
    holds = F.greatest(*[F.size(k) for k in KINDS]) > 0
    with_values = found.where(holds).withColumn("text_hash", F.xxhash64("text"))
    held = saved(with_values.select("text_hash", _surroundings().alias("keys")), "personal-data")
    telling = revealing_words(held, found.select(_blanked().alias("text")))
    pairs = held.select("text_hash", F.explode("keys").alias("key")).where("key like '%:% %'").select(
        "text_hash", F.substring_index("key", " ", 1).alias("value"), F.substring_index("key", " ", -1).alias("word"))
    told = saved(pairs.join(telling, ["value", "word"]).groupBy("text_hash", "word").agg(F.max("share").alias("share")), "personal-data")
    # Copies of a text have the same words, so they are looked up once.
    texts = with_values.join(told.select("text_hash").distinct(), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    words = texts.select("text_hash", F.explode(_bind(_blanked(), lambda text: _spans(text, _WORD))).alias("at")).select(
        "text_hash", "at.*", F.lower("at.value").alias("word")).join(told, ["text_hash", "word"])
    action = F.when(F.col("share") >= REMOVE, "remove").otherwise("generalise").alias("action")
    words = words.groupBy("text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "end", "value", action))).alias("words"))
    return with_values.join(words, "text_hash", "left").select(
        "doc_id", "text", *KINDS, F.coalesce("words", no_words).alias("words")).unionByName(
        found.where(~holds).select("doc_id", "text", *KINDS, no_words.alias("words")))


def sanitised(found: DataFrame) -> DataFrame:
    """The texts of `personal_data` without what it found: doc_id and text.

    A value becomes its kind in angle brackets, a generalised word <word>, and a removed one goes. Findings that
    overlap are replaced together, by the label of the one that begins first, then of the longer one."""
    tag = lambda column, label: F.transform(column, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("minus_end"), label(s).alias("label")))
    kind = lambda k: lambda s: F.lit(f"<{k}>")
    word = tag("words", lambda s: F.when(s["action"] == "remove", "").otherwise("<word>"))
    spans = F.sort_array(F.concat(*[tag(k, kind(k)) for k in KINDS], word))
    # Four bytes a character: a piece is found without reading what lies before it. Each begins with a byte order
    # mark, which decoding takes away.
    piece = lambda wide, start, size: F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), F.substring(wide, 4 * start + 1, 4 * size)), "UTF-32")

    def joined(found_spans: Column, wide: Column) -> Column:
        done = _running(F.transform(found_spans, lambda s: -s["minus_end"]), F.greatest)
        return _bind(done, lambda ends: F.concat(F.array_join(F.transform(found_spans, lambda s, i: _bind(
            F.coalesce(F.get(ends, i - 1), F.lit(0)), lambda at: F.when((i == 0) | (s["start"] >= at), F.concat(
                piece(wide, at, s["start"] - at), s["label"])).otherwise(""))), ""), _bind(
            F.element_at(ends, -1), lambda at: piece(wide, at, F.length("text") - at))))

    clean = _bind(spans, lambda s: _bind(F.encode("text", "UTF-32"), lambda wide: joined(s, wide)))
    return found.select("doc_id", F.when(F.greatest(*[F.size(k) for k in (*KINDS, "words")]) > 0, clean).otherwise(F.col("text")).alias("text"))


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Counts and places of what `personal_data` finds in each document.

    Returns doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the values' places) and spans (places of
    values and words), each place as kind:start:end, by kind and then start, joined by commas."""
    places = lambda column, kind: F.transform(column, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    base = F.concat(*[places(k, k) for k in KINDS])
    return personal_data(docs).select(
        "doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS], F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
        F.concat_ws(",", base, places("words", "word")).alias("spans"))
