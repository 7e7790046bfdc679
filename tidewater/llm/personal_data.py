"""Finding personal data: candidate spans judged by boosted trees.

Strict patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Looser ones also
propose spans that are written differently, and these may overlap. Gradient-boosted trees score each
candidate by its format and the text around it, and per kind a threshold, calibrated on candidates the
trees did not see, selects what is redacted besides the strict spans. All of it runs as DataFrame
expressions; positions count code points.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root
from tidewater.sources.lake import load

KINDS = ("email", "ip", "card", "phone")
#: Strict patterns, leftmost and not overlapping. A match starts at the head of a run of its characters or where the last match ended; possessive loops keep long runs linear.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)",
    "ip": r"(?:(?<![0-9])|\G)([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++)",
    "card": r"([0-9](?:[ -]?[0-9])++)",
    "phone": r"(\+[0-9][ ().0-9-]+[0-9])",
}
#: Loose patterns propose more: spelled-out addresses, separated octets, grouped card digits, and phone numbers without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]{1,64}+(?: ?(?:@|\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}+(?:(?: ?(?:\(dot\)|\[dot\]) ?| dot | \. |\.)[A-Za-z0-9-]{2,63}+){1,4}+| at [A-Za-z0-9-]{1,63}+(?: dot [A-Za-z0-9-]{2,63}+){1,4}+))",
    "ip": r"(?<![0-9.])([0-9]{1,3}+(?:(?:\[\.\]| \. |\.)[0-9]{1,3}+){3})(?![0-9])",
    "card": r"(?<![0-9])([0-9]{4}(?:[ ./-]{0,3}[0-9]{4}){2}[ ./-]{0,3}[0-9]{1,7}+)(?![0-9])",
    "phone": r"(?<![0-9+])((?:\+|00)?[0-9]{0,3}+[ .-]?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})(?![0-9])",
}
#: Ways to write the @ and the dots of an address, and ways in which ordinary words around an @, "at" or "dot" look like one.
SPELLED = ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" at ", " dot "), (" @ ", "."))
ORDINARY = ((" @", "."), (" @ ", "."), (" at ", " dot "))
#: A text without a match of these holds no span of the kind and is not searched further.
STRICT_NEEDS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9][ -]?[0-9]", "phone": "[+][0-9]"}
LOOSE_NEEDS = {"email": r"@|[(\[]at[)\]]| dot ", "ip": r"[0-9](?:\[\.\]| \. |\.)[0-9]", "card": "[0-9]{4}[ ./-]{0,3}[0-9]{4}", "phone": r"[0-9]\)|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"}
FEATURES = (
    "chars", "digits", "letters", "separators", "spaces", "groups", "longest_group", "first_digit", "luhn", "octets",
    "digit_before", "digit_after", "word_before", "word_after", "email", "ip", "card", "phone",
)
SPAN = "array<struct<start: int, end: int, found: string>>"


def spans(text: Column, kind: str, patterns: dict[str, str], needs: dict[str, str], check: bool) -> Column:
    """The matches of one kind's pattern, leftmost first, as (start, end, found); with ``check`` only the valid ones.

    The pattern is searched together with the gap before it, whose length gives the position. Each search
    starts where the last match ended, so a text is read once.
    """
    both = F.lit(r"(?s)\G(.*?)" + patterns[kind])
    gaps = F.transform(F.regexp_extract_all(text, both, F.lit(1)), lambda x: F.length(x))
    matches = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, both, F.lit(2)).alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.length(x["found"])
        more = F.concat(state["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), x["found"].alias("found"))))
        kept = F.when(valid(kind, x["found"]), more).otherwise(state["spans"]) if check else more
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast(SPAN)
    placed = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(needs[kind]), placed).otherwise(none)


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    digit = F.filter(F.transform(F.split(F.reverse(number), ""), lambda d: d.try_cast("int")), lambda d: d.isNotNull())
    counted = F.transform(digit, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(counted, F.lit(0), lambda a, b: a + b) % 10 == 0



def octets(found: Column) -> Column:
    """Whether all numbers in the span are at most 255."""
    return F.forall(F.split(found, "[^0-9]+"), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(r"^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def valid(kind: str, found: Column) -> Column:
    """The check that a strict match of ``kind`` must pass."""
    if kind == "ip":
        return octets(found)
    if kind == "card":
        return F.length(digits(found)).between(13, 19) & luhn(digits(found))
    if kind == "phone":
        return F.length(digits(found)).between(9, 15)
    return F.lit(True)


def strict_spans(text: Column, kind: str) -> Column:
    """The strict spans of one kind that pass its check; a match that fails is dropped, not searched again."""
    return spans(text, kind, STRICT, STRICT_NEEDS, check=True)


def candidates(text: Column, kind: str) -> Column:
    """The loose spans of one kind as structs of ``start``, ``end``, ``found`` and ``FEATURES`` (doubles)."""

    def describe(x: Column) -> Column:
        found, groups = x["found"], F.split(x["found"], "[^0-9]+")
        before, after = F.substring(text, F.greatest(F.lit(1), x["start"] - 19), F.least(F.lit(20), x["start"])), F.substring(text, x["end"] + 1, F.lit(20))
        format_and_context = {
            "chars": F.length(found),
            "digits": F.length(digits(found)),
            "letters": F.length(F.regexp_replace(found, "[^A-Za-z]", "")),
            "separators": F.length(F.regexp_replace(found, "[A-Za-z0-9]", "")),
            "spaces": F.length(F.regexp_replace(found, "[^ ]", "")),
            "groups": F.size(groups),
            "longest_group": F.array_max(F.transform(groups, lambda g: F.length(g))),
            "first_digit": F.coalesce(F.substring(digits(found), 1, 1).try_cast("int"), F.lit(-1)),
            "luhn": luhn(digits(found)),
            "octets": octets(found),
            "digit_before": before.rlike("[0-9][^A-Za-z]*$"),
            "digit_after": after.rlike("^[^A-Za-z]*[0-9]"),
            "word_before": F.length(F.regexp_extract(before, r"(\p{L}*)[^\p{L}]*$", 1)),
            "word_after": F.length(F.regexp_extract(after, r"^[^\p{L}]*(\p{L}*)", 1)),
        } | {k: F.lit(k == kind) for k in KINDS}
        if kind == "email":  # digits say nothing about an address
            format_and_context |= {f: F.lit(0) for f in ("digits", "groups", "longest_group", "first_digit", "luhn", "octets", "digit_before", "digit_after")}
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), x["found"].alias("found"), *[F.coalesce(format_and_context[f].cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])

    return F.transform(spans(text, kind, LOOSE, LOOSE_NEEDS, check=False), describe)


def overlapping(spans: Column, x: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"]))


def email_examples(text: Column) -> Column:
    """Candidates with a ``label``, made from a text that holds e-mail addresses.

    Every strict address is valid, and none is spelled out, so they cannot show where to stop. Right examples
    are the text's addresses in other spellings, in their place; wrong ones are its plain words with an @ or
    "at" and a dot between them.
    """

    def judged(snippet: Column, start: Column, end: Column, label: float) -> Column:
        inside = F.filter(candidates(snippet, "email"), lambda x: (x["start"] < end) & (start < x["end"]))
        return F.transform(inside, lambda x: F.struct(*[x[f].alias(f) for f in FEATURES], F.lit(label).alias("label")))

    def respelled(x: Column) -> Column:
        before, after = F.substring(text, F.greatest(F.lit(1), x["start"] - 19), F.least(F.lit(20), x["start"])), F.substring(text, x["end"] + 1, F.lit(20))
        name, host = F.substring_index(x["found"], "@", 1), F.substring_index(x["found"], "@", -1)
        written = [F.concat(name, F.lit(at), F.replace(host, F.lit("."), F.lit(dot))) for at, dot in SPELLED]
        return F.flatten(F.array(*[judged(F.concat(before, w, after), F.length(before), F.length(before) + F.length(w), 1.0) for w in written]))

    def misread(words: Column) -> Column:
        written = [F.regexp_replace(words, r"^(\w+ \w+ \w+) (\w+) (\w+)", f"$1{at}$2{dot}$3") for at, dot in ORDINARY]
        return F.flatten(F.array(*[judged(w, F.lit(0), F.length(w), 0.0) for w in written]))

    addresses = strict_spans(text, "email")
    plain = F.regexp_extract_all(text, F.lit(r"\b([A-Za-z]+(?: [A-Za-z]{2,}){7})\b"), F.lit(1))
    return F.when(F.size(addresses) > 0, F.concat(F.flatten(F.transform(addresses, respelled)), F.flatten(F.transform(plain, misread))))


class SpanModel:
    """Boosted trees over candidate features, and the score from which each kind is redacted."""

    def __init__(self, trees: list[tuple[float, object]], thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    def score(self, x: Column) -> Column:
        """The trees as one arithmetic expression over a candidate."""

        def value(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            return F.when(x[FEATURES[split.featureIndex()]] <= split.threshold(), value(node.leftChild())).otherwise(value(node.rightChild()))

        margin = F.lit(0.0)
        for weight, root in self.trees:
            margin = margin + F.lit(weight) * value(root)
        return 1 / (1 + F.exp(-2 * margin))

    def chosen(self, text: Column, kind: str, strict: Column) -> Column:
        """Candidates over the threshold that touch no strict span."""
        if kind not in self.thresholds:
            return F.array().cast("array<struct<start: int, end: int>>")
        best = F.filter(candidates(text, kind), lambda x: (self.score(x) >= self.thresholds[kind]) & ~overlapping(strict, x))
        return F.transform(best, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))


def span_examples(docs: DataFrame) -> DataFrame:
    """Labelled candidates of all documents: ``kind``, ``FEATURES``, ``label``, whether ``held`` from the trees, and how many are alike (``n``)."""
    text = F.col("text")
    labelled = [docs.select("doc_id", F.explode(email_examples(text)).alias("x")).select("doc_id", F.lit("email").alias("kind"), "x.*")]
    for kind in KINDS[1:]:
        matched = spans(text, kind, STRICT, STRICT_NEEDS, check=False)
        rows = docs.select("doc_id", matched.alias("matched"), F.explode(candidates(text, kind)).alias("x"))
        labelled.append(rows.where(overlapping(F.col("matched"), F.col("x"))).select("doc_id", F.lit(kind).alias("kind"), *[f"x.{f}" for f in FEATURES], valid(kind, F.col("x.found")).cast("double").alias("label")))
    examples = labelled[0]
    for more in labelled[1:]:
        examples = examples.unionByName(more)
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    return examples.groupBy("kind", *FEATURES, "label", held.alias("held")).agg(F.count(F.lit(1)).cast("double").alias("n"))


def learn_spans(docs: DataFrame, precision: float = 0.98) -> SpanModel:
    """Fit the trees on the candidates of all documents.

    Where a strict pattern also matches, the kind's check labels the candidate by its own characters. The
    strict match may be longer and fail, as two card numbers side by side do, while each of them is right.
    For e-mail addresses, which have no such check, ``email_examples`` are used. The trees learn from that
    how true spans look and are then asked about candidates that no valid strict span covers. On a fifth of
    the documents, kept from the trees, each kind's threshold is the lowest score whose candidates are right
    with ``precision``. Candidates that are alike are one row with a weight. Without right and wrong examples
    nothing is added.
    """
    examples = span_examples(docs).checkpoint()
    if examples.where("NOT held").select("label").distinct().count() < 2:
        return SpanModel([], {})
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=5, weightCol="n").fit(assembler.transform(examples.where("NOT held")).select("features", "label", "n"))
    model = SpanModel([(float(w), t._java_obj.rootNode()) for w, t in zip(trees.treeWeights, trees.trees)], {})
    judged = examples.where("held").select("kind", "label", "n", F.round(model.score(F.struct(*FEATURES)), 3).alias("score")).groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("all")).collect()
    for kind in KINDS:
        right = total = 0.0
        for row in sorted((r for r in judged if r.kind == kind), key=lambda r: -r.score):
            right, total = right + row.right, total + row["all"]
            if right >= precision * total and row.score >= 0.5:
                model.thresholds[kind] = math.floor(row.score * 1000 - 0.5) / 1000
    return model


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct ``personal``: per kind the strict spans, and the further ones that the trees select.

    Each is an array of (start, end), start first, end exclusive. Null and empty texts have none. All
    rows and columns are kept.
    """
    checkpoint_root(docs.sparkSession)
    model, text = learn_spans(docs), F.coalesce("text", F.lit(""))
    places = {k: F.transform(strict_spans(text, k), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))) for k in KINDS}

    def with_more(strict: Column) -> Column:
        every = F.flatten(F.array(*[strict[k] for k in KINDS]))
        return F.struct(*[strict[k].alias(k) for k in KINDS], *[model.chosen(text, k, every).alias(f"more_{k}") for k in KINDS])

    # An array of one element binds the strict spans to a name, so they are found once and not again for every use.
    bound = F.transform(F.array(F.struct(*[a.alias(k) for k, a in places.items()])), with_more)
    return docs.withColumn("personal", F.element_at(bound, 1))


def _listed(spans: dict[str, Column]) -> Column:
    """kind:start:end of all spans, by kind, then start, comma-joined."""

    def lines(kind: str) -> Column:
        return F.transform(F.array_sort(spans[kind]), lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))

    return F.array_join(F.flatten(F.array(*[lines(k) for k in spans])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many strict spans of each kind, a digest of their places, and the places of all spans to redact."""
    found = find_personal_data(load(spark, root, "documents").select("doc_id", "text"))
    strict = {k: F.col(f"personal.{k}") for k in KINDS}
    every = {k: F.concat(f"personal.{k}", f"personal.more_{k}") for k in KINDS}
    return found.select("doc_id", *[F.size(strict[k]).cast("long").alias(f"n_{k}") for k in KINDS], F.sha2(_listed(strict), 256).alias("base_sha256"), _listed(every).alias("spans"))
