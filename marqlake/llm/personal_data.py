"""Personal data in texts: strict patterns, and boosted trees for the rest.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  High-recall generators propose further spans, which may overlap.
Gradient-boosted trees score those by their format and context, and a span
whose score passes a calibrated threshold is added.  Scoring is one expression
per text, so it needs no shuffle and runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strict patterns in the order of the report.  Possessive quantifiers and the
#: looks behind give the same matches as the plain patterns, in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: High-recall generators of further spans.
GENERATORS = {
    "email": r"(?<![^\s<(\[])[\w.%+-]++ ?(?:@|\(at\)|\[at\]) ?[\w-]++(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]++)++",
    "number": r"(?<![\w.+(-])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+",
}
FEATURES = ("chars", "digits", "separators", "dots", "groups", "plus", "brackets", "at_sign", "card_digits", "checksum", "letters_after", "named_before")
NAMED = r"(?i)(mail|phone|tel|fax|mobil|call|card|visa|ip|address|contact)\W*$"
#: Shapes of addresses and phone numbers that the strict patterns miss.
LIKELY = r"[(\[](at|dot)[)\]]|^\(?[0-9]{2,4}\)|^[0-9]{1,4}[ .-]{1,2}\(?[0-9]{2,4}\)?[ .-]{1,2}([0-9]{3,4}[ .-])?[0-9]{4}$"
MIN_PRECISION = 0.99


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _count(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, match), in code points."""
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.char_length(gap).alias("gap"), hit.alias("hit")))
    none = F.array().cast("array<struct<start: int, end: int, match: string>>")

    def add(found: Column, pair: Column) -> Column:
        start = F.coalesce(F.try_element_at(found, F.lit(-1))["end"], F.lit(0)) + pair["gap"]
        end = start + F.char_length(pair["hit"])
        return F.concat(found, F.array(F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("match"))))

    return F.aggregate(F.filter(pairs, lambda p: p["hit"].isNotNull()), none, add)


def _valid(kind: str) -> Callable[[Column], Column]:
    size = lambda span: F.char_length(_digits(span["match"]))
    return {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["match"].rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"),
        "card": lambda span: (size(span) <= 19) & F.call_function("luhn_check", _digits(span["match"])),
        "phone": lambda span: size(span).between(9, 15),
    }[kind]


def strict_spans(text: Column) -> dict[str, Column]:
    """Valid matches of each strict pattern.  A match that fails its check is
    dropped, and nothing else is sought in its place."""
    return {kind: F.filter(spans(text, pattern), _valid(kind)) for kind, pattern in STRICT.items()}


def candidates(text: Column) -> Column:
    """What the generators propose: (start, end, match, x), x being the features."""

    def describe(span: Column) -> Column:
        match, digits = span["match"], _digits(span["match"])
        before = F.substring(text, F.greatest(span["start"] - 19, F.lit(1)), F.least(span["start"], F.lit(20)))
        values = (
            F.char_length(match),
            F.char_length(digits),
            _count(match, " ()-."),
            _count(match, "."),
            F.size(F.split(match, "[^0-9]+")),
            match.startswith("+"),
            _count(match, "()[]"),
            _count(match, "@"),
            F.char_length(digits).between(13, 19),
            F.call_function("luhn_check", digits),
            F.substring(text, span["end"] + 1, F.lit(1)).rlike(r"\w"),
            before.rlike(NAMED),
        )
        x = F.array(*(F.coalesce(v.cast("double"), F.lit(0.0)) for v in values))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"), match.alias("match"), x.alias("x"))

    return F.transform(F.concat(*(spans(text, pattern) for pattern in GENERATORS.values())), describe)


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (o["end"] > span["start"]))


def _tree(lines: Iterator[str], x: Column) -> Column:
    """One printed regression tree as an expression over the feature array."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split()[1]))
    _, _, feature, _, threshold = line.rstrip(")").split()
    below = _tree(lines, x)
    next(lines)  # the line that opens the other branch
    return F.when(x[int(feature)] <= float(threshold), below).otherwise(_tree(lines, x))


def _looser(text: Column, strict: Column) -> Column:
    """Features of candidates in e-mail addresses with their signs written out and in
    phone numbers without '+', made from strict matches and what stands around them."""

    def rewritten(span: Column) -> Column:
        match = span["match"]
        written_out = F.replace(F.regexp_replace(match, r"\.(?=[^@]*$)", " (dot) "), F.lit("@"), F.lit(" (at) "))
        before = F.substring(text, F.greatest(span["start"] - 19, F.lit(1)), F.least(span["start"], F.lit(20)))
        looser = F.when(match.startswith("+"), F.substring(match, F.lit(2), F.char_length(match))).otherwise(written_out)
        return F.struct(before.alias("before"), looser.alias("match"), F.substring(text, span["end"] + 1, F.lit(1)).alias("after"))

    def features(edit: Column) -> Column:
        start = F.char_length(edit["before"])
        end = start + F.char_length(edit["match"])
        found = candidates(F.concat(edit["before"], edit["match"], edit["after"]))
        return F.transform(F.filter(found, lambda c: (c["start"] < end) & (c["end"] > start)), lambda c: c["x"])

    chosen = F.filter(strict, lambda s: s["match"].contains("@") | s["match"].startswith("+"))
    return F.flatten(F.transform(F.transform(chosen, rewritten), features))


def examples(docs: DataFrame, text: str = "text") -> DataFrame:
    """What the trees learn from, over all documents: how many candidates (``n``) have
    the same features ``x`` and ``label``, and whether they are held out.

    Candidates that meet a strict match are examples of personal data, and so are strict
    matches rewritten into looser forms.  Other candidates are counter-examples, unless
    their shape or a word before them speaks for personal data: what those are is for the
    trees to say."""
    rows = docs.select(F.col(text).alias("t"), (F.xxhash64(text, F.lit(1)) % 5 == 0).alias("held_out"))
    rows = rows.select("held_out", "t", F.concat(*strict_spans(F.col("t")).values()).alias("strict"), candidates(F.col("t")).alias("found"))
    named = FEATURES.index("named_before")
    unsure = lambda c: c["match"].rlike(LIKELY) | (c["x"][named] > 0)
    example = lambda x, label: F.struct(x.alias("x"), label.alias("label"))
    own = F.transform("found", lambda c: F.struct(c["x"].alias("x"), _overlaps(c, F.col("strict")).cast("double").alias("label"), unsure(c).alias("unsure")))
    own = F.transform(F.filter(own, lambda c: (c["label"] == 1) | ~c["unsure"]), lambda c: example(c["x"], c["label"]))
    looser = F.transform(_looser(F.col("t"), F.col("strict")), lambda x: example(x, F.lit(1.0)))
    return rows.select("held_out", F.inline(F.concat(own, looser))).groupBy("held_out", "label", "x").agg(F.count("*").alias("n"))


class SpanScorer:
    """Boosted trees over candidate spans and the threshold that they must pass.

    Learns from the ``examples`` in all documents.  Equal ones are counted and weigh as
    often as they occur, so that the trees see few rows.  The threshold is the lowest
    score from which on the share of personal data is ``MIN_PRECISION`` in the fifth that
    is held out.  With examples of one sort only, nothing is ever added."""

    def __init__(self, docs: DataFrame, text: str = "text") -> None:
        rows = examples(docs, text).select("*", *(F.col("x")[k].alias(name) for k, name in enumerate(FEATURES))).cache()
        self.trees, self.threshold = None, 2.0
        if rows.where(~F.col("held_out")).select("label").distinct().count() == 2:
            vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where(~F.col("held_out")))
            model = GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.3, seed=1, weightCol="n").fit(vectors)
            self.trees = [(w, tree.toDebugString.splitlines()[1:]) for w, tree in zip(model.treeWeights, model.trees)]
            scored = rows.where("held_out").groupBy((F.floor(self.score(F.col("x")) * 1000) / 1000).alias("score"))
            good = 0.0, 0.0
            for score, right, n in sorted(scored.agg(F.sum(F.col("label") * F.col("n")), F.sum("n")).collect(), reverse=True):  # at most 1,001 rows
                good = good[0] + right, good[1] + n
                if score > 0.5 and good[0] >= MIN_PRECISION * good[1]:
                    self.threshold = score
        rows.unpersist()

    def score(self, x: Column) -> Column:
        """How likely a candidate with these features is personal data, from 0 to 1."""
        if not self.trees:
            return F.lit(0.0)
        margin = sum((_tree(iter(lines), x) * weight for weight, lines in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin))


def find(docs: DataFrame, scorer: SpanScorer, text: str = "text") -> DataFrame:
    """Add ``strict``, a struct with an array of spans for each kind, and
    ``added``, the further spans (kind, start, end) that the trees select.

    A null or empty text has no spans.  Added spans overlap no strict one; where
    they overlap each other, both stay."""
    value = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct("*").alias("_row"), value.alias("_text"))
    rows = rows.select("_row", "_text", F.struct(*(found.alias(kind) for kind, found in strict_spans(F.col("_text")).items())).alias("_strict"))
    strict = F.concat(*(F.col("_strict")[kind] for kind in STRICT))
    rows = rows.select("_row", "_strict", strict.alias("_all"), candidates(F.col("_text")).alias("_found"))
    chosen = F.filter("_found", lambda c: (scorer.score(c["x"]) >= scorer.threshold) & ~_overlaps(c, F.col("_all")))

    def kind_of(match: Column) -> Column:
        ip = match.rlike(r"^[0-9]+(\.[0-9]+){3}$")
        card = F.char_length(_digits(match)) >= 13
        return F.when(match.rlike(r"[^\d ().+-]"), "email").when(ip, "ip").when(card, "card").otherwise("phone")

    added = F.transform(chosen, lambda c: F.struct(kind_of(c["match"]).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return rows.select("_row.*", F.col("_strict").alias("_s"), added.alias("_a")).withColumns({"strict": F.col("_s"), "added": F.col("_a")}).drop("_s", "_a")
