"""Toxicity of texts: a weighted finite-state grammar finds insults and threats in their clauses.

A first transducer turns words into symbols (insult, threat, target, negation, reporting verb, clause end). Three more
rewrite these symbols in turn, by what their clause has negated, reported, or aimed at someone so far. They are small
tables, composed into one, which reads each text once and writes a match for every insult. Threats are
held until their clause ends, as their target mostly follows them.
Which words are insults, and what each kind of match weighs, is learned from labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tasks import broadcast_if_small, in_batches, materialize, worker_table
from carelake.llm.words import minima, shingles_of, texts_of, words_of

# Common words of each role in English, German, French and Spanish.
INSULTS = "idiot moron scum trash loser stupid worthless pathetic disgusting clown imbecile dumbass bastard abschaum trottel dummkopf connard ordure estúpido basura".split()
THREATS = "kill hurt destroy beat burn shoot töten umbringen verprügeln tuer frapper matar golpear".split()
TARGETS = "you your you're they them he she him her du dich ihr euch tu toi vous ils tú usted ustedes ellos".split()
NEGATIONS = "not never isn't aren't don't won't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says wrote called quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)
AIMED, NEGATED, REPORTED, AIMED_END = range(7, 11)  # written by transducers only
TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")
STEMS = (4, 5, 6, 7)
NEGATED_FOR = 3  # words after a negation that it covers
KINDS = 5  # plain, aimed, negated and reported insults; threats
NEUTRAL = (-3.0, 1.5, 2.0, 0.3, 0.5, 1.5)  # without labels to learn from


Transducer = list[list[tuple[int, int]]]  # for each state (0 comes first) and symbol read: the next state and the symbol written


def transducer(states: int, rules: dict[tuple[int, int], tuple[int, int]]) -> Transducer:
    """Rules are by state and symbol. Other symbols are copied and leave the state, but the end of a clause leads to state 0."""
    return [[rules.get((state, symbol), (0 if symbol == END else state, symbol)) for symbol in range(AIMED_END + 1)] for state in range(states)]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that writes what ``second`` makes of the symbols that ``first`` writes."""
    pairs, moves = [(0, 0)], []
    for a, b in pairs:  # grows while new pairs of states are reached
        row = []
        for next_a, between in first[a]:
            next_b, written = second[b][between]
            if (next_a, next_b) not in pairs:
                pairs.append((next_a, next_b))
            row.append((pairs.index((next_a, next_b)), written))
        moves.append(row)
    return moves


# The state is the number of words that a negation still covers.
NEGATING = transducer(NEGATED_FOR + 1, {
    **{(left, symbol): (left - 1, NEGATED if symbol in (INSULT, THREAT) else symbol) for left in range(1, NEGATED_FOR + 1) for symbol in range(AIMED_END + 1) if symbol != END},
    **{(left, NEGATION): (NEGATED_FOR, NEGATION) for left in range(NEGATED_FOR + 1)}})
REPORTING = transducer(2, {(0, REPORT): (1, REPORT), (1, INSULT): (1, REPORTED), (1, THREAT): (1, REPORTED)})
AIMING = transducer(2, {(0, TARGET): (1, TARGET), (1, INSULT): (1, AIMED), (1, END): (0, AIMED_END)})
CLAUSES = compose(compose(NEGATING, REPORTING), AIMING)
PLACES = {INSULT: 0, AIMED: 1, NEGATED: 2, REPORTED: 3}


@dataclass(frozen=True)
class Grammar:
    """Weights of insulting words and word beginnings, and of each kind of match (a bias first)."""

    words: dict[str, float]
    kinds: tuple[float, ...] = NEUTRAL


class Symbols(dict):
    """The symbol and weight of each word, looked up once for each different word; that of a threat is for clauses without a target."""

    def __init__(self, words: dict[str, float]):
        self.known = {w: (kind, 1.0) for kind, group in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in group}
        self.known |= dict.fromkeys(".!?;\n", (END, 0.0)) | {w: (INSULT, 1.0) for w in INSULTS}
        self.words = words

    def __missing__(self, word: str) -> tuple[int, float]:
        if len(self) > 300_000:
            self.clear()
        found = self.known.get(word)
        if not found or found[0] == THREAT:
            weight = max((self.words.get(word[:n], 0.0) for n in STEMS if len(word) >= n), default=0.0)
            found = (THREAT if found else INSULT if weight else OTHER, weight)
        self[word] = found
        return found


def matches(text: str, symbols: Symbols) -> list[float]:
    """The summed weights of each kind of match in a text."""
    out = [0.0] * KINDS
    state, threats, unaimed = 0, 0.0, 0.0
    for kind, weight in map(symbols.__getitem__, [*TOKEN.findall(text.lower()), "."]):
        state, written = CLAUSES[state][kind]
        if not written:
            continue
        if written in PLACES:
            out[PLACES[written]] += weight if kind == INSULT else 1.0
        elif written == THREAT:
            threats += 1.0
            unaimed += weight
        elif threats and kind == END:
            out[4 if written == AIMED_END else 0] += threats if written == AIMED_END else unaimed
            threats = unaimed = 0.0
    return out


def find_matches(docs: DataFrame, words: dict[str, float], text: str, into: str) -> DataFrame:
    """Add an array with the weight of each kind of match."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    column = docs.columns.index(text)

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        symbols = worker_table(Symbols, shared.value)
        found = pa.array([matches(str(t), symbols) if t.is_valid else [0.0] * KINDS for t in batch.column(column)], pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, into])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)
    return in_batches(docs, work, f"{schema}, `{into}` array<double>")


def without_copies(labelled: DataFrame) -> DataFrame:
    """Drop most near copies, so that words which a copied text happens to hold don't look telling.

    Copies mostly agree in a MinHash value of their five-word runs; three hash functions in turn leave few. The copy with
    the least id stays.
    """

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        least = minima(*shingles_of(words_of(texts_of(batch.column(1)))), 3).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(least[:, k].copy()) for k in range(3))], ["id", "text", "label", "x", "y", "z"])

    rows = labelled.select("id", "text", "label")
    signed = in_batches(rows, work, f"id {rows.dtypes[0][1]}, text string, label int, x long, y long, z long")
    for value in ("x", "y", "z"):
        signed = signed.groupBy(value).agg(F.min(F.struct("id", "text", "label", *({"x", "y", "z"} - {value}))).alias("least")).select(value, "least.*")
    return signed.select("text", "label")


def learn_words(labelled: DataFrame) -> dict[str, float]:
    """Word beginnings that are at least four times as likely in toxic texts, beyond chance, with the log of that ratio.

    All of them come to the driver; the number of labelled texts that are learned from bounds them.
    """
    totals = labelled.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")).first()
    if not totals.toxic or not totals.clean:
        return {}
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}']+"))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.filter(
        F.array(*(F.substring(w, 1, n) for n in STEMS)), lambda stem: F.length(stem) >= STEMS[0]))))
    counts = labelled.select("label", F.explode(stems).alias("stem")).groupBy("stem").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    share = totals.toxic / (totals.toxic + totals.clean)
    t, clean = F.col("t"), F.col("n") - F.col("t")
    surprise = 2 * (t * F.log(t / (F.col("n") * share)) + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - share)))).otherwise(0.0))
    ratio = F.log((t + 0.5) / (totals.toxic + 1) / ((clean + 0.5) / (totals.clean + 1)))
    best = counts.where(t > 0).select("stem", surprise.alias("surprise"), ratio.alias("ratio")).where("surprise > 28 AND ratio > ln(4)")
    return {r.stem: min(r.ratio, 4.0) / 4 for r in best.collect()}


def learn_kinds(rows: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, drawn towards ``NEUTRAL``."""
    x, prior = np.column_stack([np.ones(len(rows)), np.log1p(rows)]), np.array(NEUTRAL)
    w, pull = prior.copy(), np.array([1e-3, *[1.0] * KINDS])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), x.T @ (labels - p) - pull * (w - prior))
        w = w + step / max(1.0, np.abs(step).max() / 2)
    return tuple(float(v) for v in (w[0], *np.maximum(w[1:], 0)))  # no match speaks for a text


def learn_grammar(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", most_rows: int = 20_000) -> Grammar:
    """Learn from at most ``most_rows`` labelled texts, chosen by a hash of their keys.

    Rows with a null key, text or label are left out. Without both toxic and clean texts the built-in words and weights are used.
    """
    chosen = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).dropna().orderBy(F.xxhash64("id"), "id").limit(most_rows)
    chosen = materialize(chosen)
    labelled = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).dropna().join(broadcast_if_small(chosen), "id")
    labelled = materialize(without_copies(labelled))
    words = learn_words(labelled)
    rows = find_matches(labelled, words, "text", "matches").select("matches", "label").limit(2 * most_rows).toPandas()
    if rows["label"].nunique() < 2:
        return Grammar(words)
    return Grammar(words, learn_kinds(np.stack(rows["matches"]), rows["label"].to_numpy(float)))


def score_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add the probability (0 to 1) that each whole text is toxic.

    Null and empty texts get that of a text without matches. Rows and other columns stay as they are; one named ``into`` is replaced.
    """
    found = into + "_matches"
    while found in docs.columns:
        found += "_"
    bias, *weights = grammar.kinds
    total = sum((F.log1p(F.col(found)[k]) * w for k, w in enumerate(weights)), F.lit(bias))
    return find_matches(docs, grammar.words, text, found).withColumn(into, 1 / (1 + F.exp(-total))).drop(found)


def held_out(key: Column) -> Column:
    """A quarter of all documents, by the checksum of their key, from which nothing is learned."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned_from_tables(spark: SparkSession, data_dir: str) -> Grammar:
    """The grammar learned from the labelled documents of a folder, without the held-out ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return learn_grammar(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)


def toxicity_report(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, and whether it reaches the threshold for removal."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, learned_from_tables(spark, data_dir), into="score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
