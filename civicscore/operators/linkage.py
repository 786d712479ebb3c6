"""Records of one person under different voter ids, found without labeled examples.

1. Only pairs that agree on two identifying values are compared: birth date and a name, or both
   names (in either order) and the county. Such keys hold few records, however large the file.
2. Each pair becomes a pattern: how names, birth dates, middle names, gender and county compare.
3. How much each outcome speaks for one person is learned by expectation maximization over the
   counts of patterns, of which there are a few hundred at most (the Fellegi-Sunter model).
4. Pairs whose chance to be one person reaches a threshold are links.

Ids are never compared. Values are compared in any case and without outer blanks.
"""

from __future__ import annotations

from collections import defaultdict
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicscore.functions.dates import parse_text_date
from civicscore.functions.votes import is_missing
from civicscore.session import materialize
from civicscore.spec import VoterSpec

#: Outcomes of each comparison, the one that speaks most for one person first.
OUTCOMES = {
    "names": ("same", "swapped", "near", "other"),
    "born": ("same", "near", "missing", "other"),
    "middle": ("same", "missing", "other"),
    "sex": ("same", "missing", "other"),
    "county": ("same", "missing", "other"),
}
#: Where the fit starts: how often two different people of a compared pair agree. Many share a birth date or
#: a county, since pairs are chosen by them.
AGREE_BY_CHANCE = {"names": 0.02, "born": 0.6, "middle": 0.05, "sex": 0.5, "county": 0.3}
#: Pairs that the assumed starting chances count for, which steadies the fit on small files.
PRIOR_PAIRS = 10


def _patterns(pairs: DataFrame) -> DataFrame:
    """One column for each comparison of the records ``a`` and ``b``."""
    both = lambda c: (F.col(f"a.{c}"), F.col(f"b.{c}"))
    is_near = lambda x, y: F.levenshtein(x, y, 1) >= 0

    def plain(c: str) -> Column:
        x, y = both(c)
        return F.when(x.isNull() | y.isNull(), "missing").when(x == y, "same").otherwise("other")

    (first_a, first_b), (last_a, last_b), (born_a, born_b) = both("first"), both("last"), both("born")
    names = F.when((first_a == first_b) & (last_a == last_b), "same").when((first_a == last_b) & (last_a == first_b), "swapped")
    names = names.when(is_near(first_a, first_b) & is_near(last_a, last_b), "near").otherwise("other")
    born = F.when(born_a.isNull() | born_b.isNull(), "missing").when(born_a == born_b, "same").when(is_near(born_a, born_b), "near").otherwise("other")
    return pairs.select("a.id", F.col("b.id").alias("other_id"), names.alias("names"), born.alias("born"), *[plain(c).alias(c) for c in ("middle", "sex", "county")])


def match_chances(patterns: dict[tuple[str, ...], int], rounds: int = 100) -> dict[tuple[str, ...], float]:
    """The chance of each pattern to be one person, fitted to how often each occurs."""
    spread = lambda first, last, outcomes: dict.fromkeys(outcomes, (1 - first - last) / (len(outcomes) - 2)) | {outcomes[0]: first, outcomes[-1]: last}
    start = [spread(0.9, 0.03, outcomes) for outcomes in OUTCOMES.values()]
    against = [spread(AGREE_BY_CHANCE[c], 0.9 - AGREE_BY_CHANCE[c], outcomes) for c, outcomes in OUTCOMES.items()]
    of_one, of_two, share, chances = start, against, 0.5, {}
    total = sum(patterns.values())
    for _ in range(rounds):
        for p in patterns:
            one, two = (s * prod(t[o] for t, o in zip(table, p)) for s, table in ((share, of_one), (1 - share, of_two)))
            chances[p] = one / (one + two)

        def fitted(weight, prior):
            tables = []
            for k, before in enumerate(prior):
                n = defaultdict(float)
                for p, count in patterns.items():
                    n[p[k]] += count * weight(chances[p])
                all_n = sum(n.values()) + PRIOR_PAIRS
                tables.append({o: (n[o] + PRIOR_PAIRS * chance) / all_n for o, chance in before.items()})
            return tables

        of_one, of_two = fitted(lambda c: c, start), fitted(lambda c: 1 - c, against)
        share = (sum(n * chances[p] for p, n in patterns.items()) + PRIOR_PAIRS / 2) / (total + PRIOR_PAIRS)
    return chances


def link_records(voters: DataFrame, spec: VoterSpec, threshold: float = 0.9) -> DataFrame:
    """Pairs of ids that are one person by all but their ids: ``voter_id_a`` (the smaller), ``voter_id_b``.

    ``voters`` has the id and birth-date columns of ``spec``, ``first_name``, ``last_name``, ``middle_name``,
    ``gender`` and ``county_code``.
    """
    text = lambda c: F.when(~is_missing(F.col(c), spec.missing_text), F.nullif(F.lower(F.trim(c)), F.lit("")))
    born = parse_text_date(F.col(spec.dob_col), spec.date_format, spec.date_shape).cast("string")
    named = {"first": "first_name", "last": "last_name", "middle": "middle_name", "sex": "gender", "county": "county_code"}
    records = materialize(voters.select(F.col(spec.id_col).alias("id"), born.alias("born"), *[text(c).alias(n) for n, c in named.items()]).distinct())

    names = F.least("first", "last"), F.greatest("first", "last")
    known = lambda *cs: F.when(F.array_position(F.transform(F.array(*cs), lambda c: c.isNull()), F.lit(True)) == 0, F.xxhash64(*cs))
    keys = [known(F.lit("l"), "born", "last"), known(F.lit("f"), "born", "first"), known(F.lit("s"), "born", *names), known(F.lit("c"), "county", *names)]
    keyed = records.select(F.struct(*records.columns).alias("r"), F.explode(F.array_compact(F.array(*keys))).alias("key"))
    pairs = keyed.withColumnRenamed("r", "a").join(keyed.withColumnRenamed("r", "b"), "key").where("a.id < b.id")
    compared = materialize(_patterns(pairs.select("a", "b").distinct()))

    counts = {tuple(r[c] for c in OUTCOMES): r["count"] for r in compared.groupBy(*OUTCOMES).count().collect()}
    found = [p for p, chance in match_chances(counts).items() if chance >= threshold]
    matching = voters.sparkSession.createDataFrame(found, ", ".join(f"{c} string" for c in OUTCOMES))
    links = compared.join(F.broadcast(matching), list(OUTCOMES), "left_semi")
    return links.select(F.col("id").alias("voter_id_a"), F.col("other_id").alias("voter_id_b")).distinct()
