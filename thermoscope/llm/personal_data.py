"""Personal data in texts: checked patterns, and further candidates judged by boosted trees.

Four patterns with checks find e-mail addresses, IP addresses, card numbers and
phone numbers as they are usually written.  Wider patterns propose spans that
these miss, such as phone numbers without a country code, IPv6 addresses or
addresses spelled ``name at host dot com``; they overlap and are often wrong.  Gradient-boosted
trees judge each proposal by its format and the words before it.

The trees learn from the corpus itself: the checked patterns' matches are
right, also when rewritten the way the wide patterns expect them, and numbers
that have no form of personal data are wrong.  On spans kept from the training,
each kind gets the lowest threshold that reaches a wanted precision.  The
fitted trees are applied as one SQL expression.
"""

from __future__ import annotations

import collections
import functools
import itertools
import math

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermoscope.llm.components import stored
from thermoscope.llm.text import let

KINDS = ("email", "ip", "card", "phone")
#: The share of accepted spans that are to be personal data, for each kind.
MIN_PRECISION = 0.95
_BEFORE = 24
#: Words that announce personal data, as regular expressions over the text before a span.
CUES = {"email": r"(?i)\b(?:e-?mail|contact|write to|reach|courriel|correo)\b", "ip": r"(?i)\b(?:ip|host|server|address)\b", "card": r"(?i)\b(?:card|visa|master|amex|credit|account|karte|kreditkarte|carte|tarjeta)\b", "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|cell|telefon|handy|t[ée]l[ée]phone|t[ée]l|tel[ée]fono|m[óo]vil)\b"}

# The patterns below take single characters in loops only, never groups, so
# that neither time nor stack grows with the square or depth of a long match.
# `_joints` first marks separators that cannot be inside a match with "|".
_EMAIL = r"(?:(?<![A-Za-z0-9._%+\x01-])|\G)[A-Za-z0-9._%+\x01-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9][0-9 -]*+(?<=[0-9 -][0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Wide patterns by kind; their matches are proposals.
PROPOSALS = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]| at ) ?[a-z0-9-]{1,63}+(?: ?(?:\(dot\)|\[dot\]| dot ) ?[a-z0-9-]{1,63}+){1,8}",
    "ip": r"(?i)(?<![0-9a-z:.])(?:[0-9a-f]{1,4}:|::)[0-9a-f:]{1,37}(?:[0-9.]{1,15}(?<=[0-9]))?(?![0-9a-z:])",
    "phone": r"(?<![0-9+])(?<![0-9+][ ()./-])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,11}(?![ ()./-]{0,2}[0-9])",
    "card": r"(?<![0-9+])(?<![0-9+][ .-])[0-9](?:[ -]?[0-9]){12,18}(?![ .-]?[0-9])",
}
_BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_IP4 = rf"{_BYTE}(?:\.{_BYTE}){{3}}"
_IP6 = rf"(?i)(?:[0-9a-f]{{1,4}}:){{7}}[0-9a-f]{{1,4}}|(?!.*::.*::)(?=.*::)(?=.*[0-9a-f])(?:[0-9a-f]{{0,4}}:){{2,7}}(?:[0-9a-f]{{0,4}}|{_IP4})"
#: Local phone numbers: an area code led by 0 or in brackets, or groups of 3, 3 and 4 digits; no dates or fractions.
_LOCAL = r"(?!0[.][0-9]+$|[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}$)(?:\(?0[1-9]|\([0-9]).*|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"


def _joints(text: Column, separators: str, inside: str) -> Column:
    """``text`` with each of ``separators`` not between two characters of ``inside`` as "|"; lengths stay."""
    return F.regexp_replace(text, f"[{separators}](?![{inside}])|(?<![{inside}])[{separators}]", "|")


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Matches of ``pattern``, leftmost first and not overlapping, with their places in code points."""
    span = lambda start, m: F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(m)).alias("end"), m.alias("match"))
    none = F.filter(F.array(span(F.lit(0), F.lit(""))), lambda s: F.lit(False))

    def placed(found: Column) -> Column:
        pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("hit"))
        step = lambda acc, p: let(acc["at"] + F.length(p["gap"]), lambda at: F.struct((at + F.length(F.coalesce(p["hit"], F.lit("")))).alias("at"), F.when(p["hit"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(span(at, p["hit"])))).alias("spans")))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda f: F.when(F.size(f) == 0, none).otherwise(placed(f)))


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    """16 to 19 digits whose Luhn sum is a multiple of ten."""
    return let(_digits(match), lambda d: F.length(d).between(16, 19) & F.call_function("luhn_check", d))


def checked_spans(text: Column) -> Column:
    """Spans of the four checked patterns, by kind and then place; matches that fail their check are dropped."""
    none = lambda kind: F.filter(_spans(F.lit(""), "x", kind), lambda s: F.lit(False))
    dotted = F.regexp_replace(F.replace(text, F.lit("\x01"), F.lit("|")), r"\.(?![A-Za-z0-9-])", "\x01")
    email = F.when(text.contains("@"), let(dotted, lambda t: _spans(t, _EMAIL, "email"))).otherwise(none("email"))
    ip = F.filter(_spans(text, _IP, "ip"), lambda s: s["match"].rlike(f"^{_IP4}$"))
    card = let(_joints(text, " -", "0-9"), lambda t: _spans(t, _CARD, "card"))
    phone = F.when(text.contains("+"), _spans(text, _PHONE, "phone")).otherwise(none("phone"))
    return F.when(text.rlike("[0-9@]"), F.concat(email, ip, F.filter(card, lambda s: _is_card(s["match"])), F.filter(phone, lambda s: F.length(_digits(s["match"])).between(8, 15))))


def proposed_spans(text: Column) -> Column:
    """Spans of the wide patterns; they may overlap each other and the checked ones."""
    return F.concat(*[_spans(text, pattern, kind) for kind, pattern in PROPOSALS.items()])


def _before(text: Column, span: Column) -> Column:
    start = span["start"]
    return F.substring(text, F.greatest(start - _BEFORE, F.lit(0)) + 1, F.least(start, F.lit(_BEFORE)))


def _has_cue(before: Column, span: Column) -> Column:
    return functools.reduce(Column.__or__, [(span["kind"] == kind) & before.rlike(words) for kind, words in CUES.items()])


def _well_formed(span: Column) -> Column:
    """Whether a span has a form usual for its kind."""
    match, kind = span["match"], span["kind"]
    digits = _digits(match)
    card = F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    phone = F.length(digits).between(7, 15) & match.rlike(rf"^(?:\+.*|{_LOCAL})$")
    return F.when(kind == "card", card).when(kind == "phone", phone).when(kind == "ip", match.rlike(f"^(?:{_IP4}|{_IP6})$")).otherwise(F.lit(True))


def _features(text: Column, span: Column) -> list[Column]:
    """Numbers that describe a span's format and what stands before it."""
    match, before = span["match"], _before(text, span)
    n = lambda c: c.cast("double")
    share = lambda chars: n(F.length(match) - F.length(F.regexp_replace(match, chars, ""))) / F.greatest(F.length(match), F.lit(1))
    return [n(F.length(match)), n(F.length(_digits(match))), share("[0-9]"), share("[a-zA-Z]"), share("[ ().-]"), n(before.rlike(r"[0-9#$€£][ .,-]*$")), n(before.rlike(r"[A-Za-z,:;] ?$")), n(_has_cue(before, span)), n(_well_formed(span))]


def _rewritten(span: Column) -> Column:
    """A checked span in a form that only the wide patterns find: a local phone number, a spelled-out address."""
    match, kind = span["match"], span["kind"]
    local = F.regexp_replace(match, r"^\+(?:1|[2-9][0-9])[ .-]*", "")
    local = F.when(local.rlike(f"^(?:{_LOCAL})$"), local).otherwise(F.concat(F.lit("0"), local))
    spelled = F.replace(F.replace(match, F.lit("@"), F.lit(" at ")), F.lit("."), F.lit(" dot "))
    return F.struct(kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.when(kind == "phone", local).when(kind == "email", spelled).otherwise(match).alias("match"))


def training_spans(docs: DataFrame, limit: int | None = None) -> DataFrame:
    """A row ``(f0, f1, ..., label, kind)`` for each span to learn from, or up to ``limit`` of them, chosen by hash.

    Label 1 are matches of the checked patterns, as they are and rewritten.
    Label 0 are runs of digits and separators that none of them accepts, that
    have no usual form of a phone or card number and that no word announces.
    """
    runs = r"(?<![0-9+])[0-9][0-9 ().-]{3,30}[0-9](?![0-9])"
    text = F.col("text")

    def both(checked: Column) -> Column:
        clear = lambda s: ~F.exists(checked, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))
        wrong = lambda s: clear(s) & ~_well_formed(s) & ~_has_cue(_before(text, s), s)
        marked = lambda spans, label: F.transform(spans, lambda s: F.struct(F.lit(label).alias("label"), s.alias("span")))
        kind = lambda s: F.when(F.length(_digits(s["match"])) > 12, "card").otherwise("phone")
        numbers = F.transform(_spans(text, runs, "phone"), lambda s: F.struct(kind(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match")))
        return F.concat(marked(checked, 1.0), marked(F.transform(checked, _rewritten), 1.0), marked(F.filter(numbers, wrong), 0.0))

    rows = docs.filter(text.rlike("[0-9@]")).select("text", F.explode(let(F.coalesce(checked_spans(text), F.array()), both)).alias("s"))
    rows = rows.select(*[f.alias(f"f{i}") for i, f in enumerate(_features(text, F.col("s.span")))], "s.label", "s.span.kind")
    return rows if limit is None else rows.orderBy(F.xxhash64(*rows.columns), *rows.columns).limit(limit)


def _counted(spans: DataFrame) -> DataFrame:
    """The different rows of ``spans``, of which there are few, with their number ``n``."""
    return spans if "n" in spans.columns else stored(spans.groupBy(*spans.columns).agg(F.count("*").cast("double").alias("n")).orderBy(*spans.columns))


def fit_trees(spans: DataFrame) -> list[tuple[float, object]]:
    """``(weight, root)`` of each boosted tree; none if ``spans`` has one label only."""
    spans = _counted(spans)
    if spans.select("label").distinct().count() < 2:
        return []
    names = [c for c in spans.columns if c.startswith("f")]
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(spans)
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7, weightCol="n").fit(rows)
    return [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)]


def _tree(node, features: list[Column]) -> Column:
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


def _margin(trees: list[tuple[float, object]], features: Column) -> Column:
    """What the boosted trees say of an array of features: above 0 is rather personal data."""
    return sum((w * _tree(root, [F.get(features, i) for i in range(9)]) for w, root in trees), F.lit(0.0))


def lowest_margin(judged: list[tuple[float, ...]], min_precision: float) -> float:
    """The lowest threshold over which ``min_precision`` of the ``(margin, label)`` have label 1.

    A third value says how often a margin and label come.  The threshold lies
    halfway to the next lower margin, or at 0 if all may be accepted.
    """
    right, every = collections.Counter(), collections.Counter()
    for margin, label, *times in judged:
        every[margin] += times[0] if times else 1
        right[margin] += label * (times[0] if times else 1)
    margins, accepted = sorted(every, reverse=True), None
    sums = zip(itertools.accumulate(right[m] for m in margins), itertools.accumulate(every[m] for m in margins))
    for i, (good, n) in enumerate(sums):
        if good >= min_precision * n:
            accepted = i
    if accepted is None:
        return math.inf if judged else 0.0
    return (margins[accepted] + margins[accepted + 1]) / 2 if accepted + 1 < len(margins) else min(margins[accepted], 0.0)


def fit_judge(spans: DataFrame, min_precision: float) -> tuple[list[tuple[float, object]], dict[str, float]]:
    """Trees fitted on three quarters of ``spans``, and each kind's threshold from the rest.

    A kind without both labels in the rest takes the threshold of all kinds.
    """
    held_out = F.pmod(F.xxhash64(*spans.columns), F.lit(4)) == 0
    spans = _counted(spans)
    trees = fit_trees(spans.filter(~held_out)) or fit_trees(spans)
    if not trees:
        return [], {}
    features = F.array(*[c for c in spans.columns if c.startswith("f")])
    judged = spans.filter(held_out).select("kind", let(features, lambda f: _margin(trees, f)).alias("margin"), "label", "n")
    judged = judged.groupBy("kind", "margin", "label").agg(F.sum("n")).collect()  # the trees give few different margins
    of = {kind: [row for k, *row in judged if k == kind] for kind in KINDS}
    every = lowest_margin([row for _, *row in judged], min_precision)
    return trees, {kind: lowest_margin(rows, min_precision) if len({label for _, label, _ in rows}) > 1 else every for kind, rows in of.items()}


def find_personal_data(docs: DataFrame, training_limit: int | None = None, min_precision: float = MIN_PRECISION) -> DataFrame:
    """``docs`` with ``checked`` and ``spans`` added or replaced: arrays of ``(kind, start, end)`` in code points.

    ``checked`` are the checked patterns' spans.  ``spans`` has them all and
    each proposal that does not overlap them and that the trees accept with the
    threshold of its kind for ``min_precision``, by kind and then start.  A null text counts as empty.  Every
    row is handled by itself, so ids may be null or repeated.
    """
    trees, lowest = fit_judge(training_spans(docs.select("text"), training_limit), min_precision)
    text = F.coalesce(F.col("text"), F.lit(""))
    place = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    none = F.filter(F.transform(_spans(F.lit(""), "x", "ip"), place), lambda s: F.lit(False))

    def accepted(span: Column) -> Column:
        needed = functools.reduce(lambda other, kind: F.when(span["kind"] == kind, lowest[kind]).otherwise(other), KINDS, F.lit(math.inf))
        return let(F.array(*_features(text, span)), lambda f: _margin(trees, f)) >= needed

    def more(checked: Column) -> Column:
        clear = lambda s: ~F.exists(checked, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))
        return F.filter(F.filter(proposed_spans(text), clear), accepted) if trees else F.filter(checked, lambda s: F.lit(False))

    found = let(F.coalesce(checked_spans(text), F.filter(_spans(F.lit(""), "x", "ip"), lambda s: F.lit(False))), lambda c: F.struct(F.transform(c, place).alias("checked"), F.transform(F.concat(c, more(c)), place).alias("all")))
    marked = docs.withColumn("_found", found)
    return marked.withColumns({"checked": F.coalesce("_found.checked", none), "spans": _by_kind(F.col("_found.all"))}).drop("_found")


def _by_kind(spans: Column) -> Column:
    def of(kind: str) -> Column:
        return F.array_sort(F.filter(spans, lambda s: s["kind"] == kind))

    return F.concat(*map(of, KINDS))
