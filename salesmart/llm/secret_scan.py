"""Find secrets in texts: by fixed patterns, and by how random a string looks.

Patterns find assigned passwords, access keys and hexadecimal digests. What they
leave of a text is searched for strings that a character Markov model of random
strings explains much better than one of ordinary words and identifiers. All of
it is expressed by Spark's own functions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Assigned values, access keys and digests. An assigned value counts from eight characters on.
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 8
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Characters of the strings that the models judge; any other ends a string.
ALPHABET = ascii_letters + digits + "+/_=-"
#: The shortest string to judge, and the log-likelihood ratio from which it counts as random.
LEAST_CHARS, LEAST_RATIO = 16, 10.0
#: Documents whose words teach what is ordinary, the shortest such word, and random strings of each sort.
SAMPLE_ROWS, WORD_CHARS, SAMPLE_STRINGS = 500, 6, 2_000

#: Kinds of secrets, in the order in which those with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]

_INTS, _FOUND = "array<int>", "array<struct<start:int,value:string>>"


def _strings(least: int) -> str:
    """Pattern of whole strings of the alphabet; both other patterns match only inside of them."""
    return f"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{least},}}"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_sums(numbers: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Appending copies an array, so the sums are built in blocks of about the
    root of the array's size.
    """
    zero, none = F.lit(0).cast("int"), F.array().cast(_INTS)

    def sums(values: Column) -> Column:
        def add(state: Column, number: Column) -> Column:
            done = F.concat(state["done"], F.array(state["now"]))
            return F.struct(done.alias("done"), (state["now"] + number).alias("now"))

        return F.reduce(values, F.struct(none.alias("done"), zero.alias("now")), add, lambda state: state["done"])

    def in_blocks(values: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(values))).cast("int")
        starts = F.sequence(F.lit(1), F.size(values), width)
        blocks = F.transform(starts, lambda at: F.slice(values, at, width))
        totals = F.transform(blocks, lambda block: F.reduce(block, zero, lambda s, n: s + n))
        return F.flatten(F.zip_with(blocks, sums(totals), lambda b, start: F.transform(sums(b), lambda s: s + start)))

    return _let(numbers, lambda values: F.when(F.size(values) > 0, in_blocks(values)).otherwise(none))


def _parts(text: Column, pattern: str, use: Callable[[Column, Column, Column], Column]) -> Column:
    """``use`` the matches of a pattern, the texts between them, and where each of these starts."""

    def placed(parts: Column) -> Column:
        steps = F.zip_with(
            parts["gaps"], parts["hits"], lambda g, h: F.char_length(g) + F.coalesce(F.char_length(h), F.lit(0))
        )
        return _let(running_sums(steps), lambda starts: use(parts["hits"], parts["gaps"], starts))

    hits, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    return _let(F.struct(hits.alias("hits"), gaps.alias("gaps")), placed)


def _found(start: Column, value: Column) -> Column:
    return F.struct(start.alias("start"), value.alias("value"))


def matches(text: Column, pattern: str) -> Column:
    """``start`` (in code points) and ``value`` of all matches of a pattern."""

    def found(hits: Column, gaps: Column, starts: Column) -> Column:
        return F.transform(hits, lambda hit, at: _found(F.get(starts, at) + F.char_length(F.get(gaps, at)), hit))

    return F.when(text.rlike(pattern), _parts(text, pattern, found)).otherwise(F.array().cast(_FOUND))


def between(text: Column, pattern: str) -> Column:
    """``start`` and ``value`` of what the matches of a pattern leave of a text."""
    whole = F.array(_found(F.lit(0), text))
    rest = _parts(text, pattern, lambda hits, gaps, starts: F.zip_with(starts, gaps, _found))
    return F.when(text.rlike(pattern), rest).otherwise(whole)


def _inside(found: Column, pattern: str, search: Callable[[Column, str], Column] = matches) -> Column:
    """``search`` the values found before; places are those in the whole text."""

    def moved(outer: Column) -> Column:
        return F.transform(search(outer["value"], pattern), lambda f: _found(f["start"] + outer["start"], f["value"]))

    return F.flatten(F.transform(found, moved))


def _codes(string: Column) -> Column:
    """The places of a string's characters in the alphabet, from 1."""
    return F.transform(F.split(string, ""), lambda c: F.instr(F.lit(ALPHABET), c))


def labelled_samples(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``string`` and whether it is ``random``, for :func:`learn`.

    Ordinary ones are the different words of up to ``SAMPLE_ROWS`` documents,
    drawn by a hash of their ids, without what the patterns find, and numbers.
    Random ones are hashes in the usual alphabets.
    """
    ids = documents.select(F.col(id_col).alias("id")).where("id IS NOT NULL")
    chosen = ids.distinct().orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # At most SAMPLE_ROWS ids, so the texts aren't shuffled.
    sample = texts.join(F.broadcast(chosen), "id", "left_semi").where("text IS NOT NULL")
    words = _inside(between(F.col("text"), ASSIGN), _strings(WORD_CHARS))
    words = sample.select(F.explode(words["value"]).alias("string")).distinct()
    words = words.where(~F.col("string").rlike(f"{ACCESS}|{HEX}"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    sorts = [F.substring(digest, 1, 40), F.upper(digest), F.base64(F.unhex(digest)), F.upper(F.base64(F.unhex(digest)))]
    made = documents.sparkSession.range(SAMPLE_STRINGS)
    numbers = made.select(F.explode(F.array(*[F.abs(F.xxhash64("id", F.lit(i))).cast("string") for i in range(4)])).alias("string"))
    strange = made.select(F.explode(F.array(*sorts)).alias("string"))
    return words.unionByName(numbers).withColumn("random", F.lit(False)).unionByName(strange.withColumn("random", F.lit(True)))


def learn(samples: DataFrame) -> list[float]:
    """How much likelier each character follows another in a random string than in an ordinary one, as logarithms.

    Every character is taken to have followed every other once more than it did.
    """
    size = len(ALPHABET) + 1
    codes = samples.select("random", _codes(F.col("string")).alias("codes"))
    pairs = F.transform("codes", lambda c, at: F.when(at > 0, F.get("codes", at - 1)).otherwise(0) * size + c)
    counted = codes.select("random", F.explode(pairs).alias("pair")).groupBy("pair").agg(
        *[F.count_if(F.col("random") == kind).alias(name) for name, kind in (("strange", True), ("usual", False))]
    )
    every = samples.sparkSession.range(size * size).withColumnRenamed("id", "pair").join(counted, "pair", "left")
    after = Window.partitionBy(F.floor(F.col("pair") / size))

    def share(name: str) -> Column:
        seen = F.coalesce(name, F.lit(0)) + 1
        return F.log(seen / F.sum(seen).over(after))

    rows = every.select("pair", F.round(share("strange") - share("usual"), 4).alias("ratio")).collect()
    return [row.ratio for row in sorted(rows)]


def random_ratio(string: Column, model: list[float]) -> Column:
    """The log-likelihood ratio of a string of the alphabet: above 0, it is likelier a random one."""
    # One text is quicker to send than thousands of numbers; it is parsed once.
    ratios = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")
    size = len(ALPHABET) + 1

    def step(state: Column, code: Column) -> Column:
        return F.struct(code.alias("last"), (state["sum"] + F.get(ratios, state["last"] * size + code)).alias("sum"))

    start = F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum"))
    return F.reduce(_codes(string), start, step, lambda state: state["sum"])


def find_secrets(
    df: DataFrame, model: list[float], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col`` and the ``secrets`` of each text: ``start``, ``end``, ``kind`` and ``value``, by start and kind.

    Places are in code points and ``end`` is exclusive. Secrets of one kind never
    overlap, but an assigned value can be a digest too. Random strings are looked
    for in what the patterns leave of the text.

    One row per input row, repeated ones too. Null and empty texts have no
    secrets; null ids are kept. Texts of any length are read whole. Other columns
    are ignored.
    """
    text, none = F.col("text"), F.array().cast(_FOUND)
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    assigns = F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))

    def long_enough(hit: Column) -> Column:
        return F.char_length(F.regexp_extract(hit["value"], ASSIGN, 1)) >= ASSIGNED_CHARS

    assigned = F.when(assigns, F.filter(matches(text, ASSIGN), long_enough)).otherwise(none)
    texts = texts.withColumns({"assign": assigned, "strings": matches(text, _strings(LEAST_CHARS))})
    long_assign = ASSIGN.replace("]+)", f"]{{{ASSIGNED_CHARS},}})")
    outside = F.when(
        F.size("assign") > 0, _inside(between(text, long_assign), _strings(LEAST_CHARS))
    ).otherwise(F.col("strings"))
    left = _inside(_inside(outside, f"{ACCESS}|{HEX}", between), _strings(LEAST_CHARS))
    found = texts.select(
        "id", "assign",
        _inside(F.col("strings"), ACCESS).alias("access"),
        _inside(F.col("strings"), HEX).alias("hex"),
        F.filter(left, lambda hit: random_ratio(hit["value"], model) >= LEAST_RATIO).alias("random"),
    )

    def ranked(rank: int) -> Column:
        return F.transform(KINDS[rank], lambda f: F.struct(f["start"].alias("start"), F.lit(rank).alias("rank"), f["value"].alias("value")))

    def span(hit: Column) -> Column:
        return F.struct(
            hit["start"].alias("start"),
            (hit["start"] + F.char_length(hit["value"])).alias("end"),
            F.element_at(F.array(*map(F.lit, KINDS)), hit["rank"] + 1).alias("kind"),
            hit["value"].alias("value"),
        )

    every = F.array_sort(F.concat(*map(ranked, range(len(KINDS)))))
    return found.select(F.col("id").alias(id_col), F.transform(every, span).alias("secrets"))
