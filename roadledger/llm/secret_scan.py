"""Find credentials in texts: by their form, and by how random a string looks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadledger.llm.common import settled, whole_text

# Credentials known by their form: the pattern, the group whose length counts, and its least length.
# The last two patterns hold that length themselves, as nothing shorter inside a match could pass.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
KINDS = (*FORMS, "random")
# Strings whose randomness is tested.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?![0-9]+(?![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{16,}={0,2}"
# By encoding: its pattern, how many characters it uses, and how often two characters of an ordinary string in it are equal.
ENCODINGS = (("^([0-9a-f]+|[0-9A-F]+)$", 16, 0.12), ("^[A-Z2-7]+=*$", 32, 0.07), ("", 64, 0.065))
# How often neighbours in an ordinary string differ in kind (digit, capital, small letter).
SWITCHES = 0.08
# Share of false finds among the random strings found.
FALSE_FINDS = 0.001
# Deviations are counted in steps of a tenth, up to this many.
STEPS = 400

# Where each string of ``parts`` begins, if ``gaps`` are the texts in front of each of them.
PLACED = """aggregate(zip_with({parts}, slice({gaps}, 1, size({parts})), (part, gap) -> named_struct('part', part, 'gap', gap)), named_struct('at', 0, 'found', CAST(array() AS ARRAY<STRUCT<start: INT, part: STRING>>)),
 (a, x) -> named_struct('at', a.at + char_length(x.gap) + char_length(x.part), 'found', concat(a.found, array(named_struct('start', a.at + char_length(x.gap), 'part', x.part)))), a -> a.found)"""

CODES = "transform(candidates, c -> named_struct('start', c.start, 'part', c.part, 'codes', transform(split(c.part, ''), x -> ascii(x))))"
# ``squares``: sum of the squared counts of the characters. ``walk``: sums over neighbours, with the last character in front of the first.
COUNTED = """transform({codes}, c -> named_struct('start', c.start, 'part', c.part, 'n', CAST(size(c.codes) AS DOUBLE),
 'squares', aggregate(array_sort(c.codes), named_struct('last', -1, 'run', 0, 'sum', 0L), (a, x) -> named_struct('last', x, 'run', IF(a.last = x, a.run + 1, 1), 'sum', a.sum + IF(a.last = x, 2L * a.run + 1, 1L)), a -> a.sum),
 'walk', aggregate(c.codes, named_struct('last', element_at(c.codes, -1), 'switches', 0, 'x', 0D, 'xx', 0D, 'xy', 0D),
  (a, x) -> named_struct('last', x, 'switches', a.switches + IF((x < 58) = (a.last < 58) AND (x < 91) = (a.last < 91), 0, 1), 'x', a.x + x, 'xx', a.xx + x * x, 'xy', a.xy + x * a.last))))"""


def spans_of(kind: str) -> Column:
    pattern, group, least = FORMS[kind]
    passing = F.filter(f"placed_{kind}", lambda s: F.char_length(F.regexp_extract(s["part"], pattern, group)) >= least)
    return F.transform(passing, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (s["start"] + F.char_length(s["part"])).alias("end")))


def deviations() -> Column:
    """How far each counted candidate is from an ordinary string of its length: ``start``, ``end``, ``size`` (its length by powers of two), ``step``.

    Two tests are summed. Ordinary strings use few characters often, which makes
    the chi-squared statistic against equal use large, and seldom change between
    digits, capitals and small letters. A third one excludes: a string whose
    neighbours are correlated, such as a count or an alphabet, is no secret.
    """
    by_encoding = [" ".join(f"WHEN c.part RLIKE '{pattern}' THEN {value}" for pattern, *values in ENCODINGS for value in [values[i]]) for i in (0, 1)]
    encoded = f"transform(counted, c -> named_struct('c', c, 'k', CASE {by_encoding[0]} END, 'equal', CASE {by_encoding[1]} END))"
    tested = f"""transform({encoded}, e -> named_struct('c', e.c,
     'uniform', (e.k * (1 + (e.c.n - 1) * e.equal) - e.c.n - (e.k * e.c.squares / e.c.n - e.c.n)) / sqrt(2 * (e.k - 1) + 4 * greatest(0, (e.c.n - 1) * (e.k * e.equal - 1))),
     'runs', (e.c.walk.switches - e.c.n * {SWITCHES}) / sqrt(e.c.n * {SWITCHES * (1 - SWITCHES)}),
     'serial', sqrt(e.c.n) * abs(1 / e.c.n + (e.c.n * e.c.walk.xy - e.c.walk.x * e.c.walk.x) / greatest(1, e.c.n * e.c.walk.xx - e.c.walk.x * e.c.walk.x))))"""
    return F.expr(f"""transform({tested}, t -> named_struct('start', t.c.start, 'end', t.c.start + char_length(t.c.part), 'size', CAST(floor(log2(t.c.n)) AS INT),
     'step', IF(t.serial > 3, 0, CAST(least({STEPS}, greatest(0, floor(10 * (t.uniform + t.runs) / sqrt(2)))) AS INT))))""")


def least_steps(scanned: DataFrame) -> dict[int, int]:
    """The step from which on strings of each size count as random, so that few of all finds are false.

    This is the rule of Benjamini and Hochberg over all strings of about the same
    length. It needs only how many there are at each step.
    """
    counts = scanned.select(F.explode("tested").alias("t")).groupBy("t.size", "t.step").count()
    above = Window.partitionBy("size").orderBy(F.desc("step"))
    chance = F.when(F.col("step") > 0, F.exp(-F.pow(F.col("step") / 10, 2) / 2) / 2).otherwise(1.0)
    ranked = counts.withColumn("found", F.sum("count").over(above)).withColumn("all", F.sum("count").over(Window.partitionBy("size")))
    return dict(map(tuple, ranked.where(chance * F.col("all") <= FALSE_FINDS * F.col("found")).groupBy("size").agg(F.min("step")).collect()))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Where each whole text holds credentials: ``doc_id``, ``base`` (found by form) and ``spans`` (all).

    Spans are ``(start, kind, end)`` in code points, ``end`` exclusive, in order;
    ``kind`` is a place in ``KINDS``. Besides the known forms, every string of 16 or
    more characters of an encoding is tested for randomness, with a threshold that
    depends on its length and on all the strings of the corpus. Such a span is left
    out where one found by form overlaps it.

    Returns one row per row of ``docs``. NULL text counts as empty.
    """
    patterns = {kind: pattern for kind, (pattern, *_) in FORMS.items()} | {"candidate": CANDIDATE}
    texts = docs.select("doc_id", whole_text().alias("text"), *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"parts_{kind}") for kind, p in patterns.items()])
    gaps = texts.select("doc_id", *[f"parts_{kind}" for kind in patterns],
                        *[F.when(F.size(f"parts_{kind}") > 0, F.split("text", p, -1)).alias(f"gaps_{kind}") for kind, p in patterns.items()])
    placed = gaps.select("doc_id", *[F.expr(f"IF(size(parts_{kind}) > 0, {PLACED.format(parts=f'parts_{kind}', gaps=f'gaps_{kind}')}, array())").alias(f"placed_{kind}") for kind in patterns])
    found = placed.select("doc_id", F.sort_array(F.concat(*map(spans_of, FORMS))).alias("base"), F.col("placed_candidate").alias("candidates"))
    counted = found.select("doc_id", "base", F.expr(COUNTED.format(codes=CODES)).alias("counted"))
    scanned = settled(counted.select("doc_id", "base", deviations().alias("tested")))
    least = [F.lit(v) for pair in least_steps(scanned).items() for v in pair]
    limits = F.create_map(*least) if least else F.create_map(F.lit(-1), F.lit(0))
    random = F.filter("tested", lambda t: (t["step"] >= F.coalesce(F.try_element_at(limits, t["size"]), F.lit(STEPS + 1)))
                      & ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    added = F.transform(random, lambda t: F.struct(t["start"].alias("start"), F.lit(len(FORMS)).alias("kind"), t["end"].alias("end")))
    return scanned.select("doc_id", "base", F.sort_array(F.concat("base", added)).alias("spans"))


def how_many(spans: str, kind: str) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def listed(spans: str) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
