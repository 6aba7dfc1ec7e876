"""Scores documents for toxicity with gradient-boosted trees over dense text features.

Features are densities of lexicon words (a short built-in list, and words and word stems
learned from labelled documents), their closeness to second-person words, capitals,
punctuation and disguised spellings. Isotonic regression turns the trees' output into a
probability. The lexicon, the trees and the calibration learn from separate documents.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tanaban.llm.labelled import FOLDS, HELD_OUT, labelled_texts, training_labels
from tanaban.llm.rows import remainder, with_computed, without
from tanaban.sources.tables import read_table
from tanaban.storage import stage

#: Labelled documents that the classifier is fitted on, at most.
MAX_LABELLED = 40_000
#: Terms the learned lexicon may have, and toxic documents that a term must occur in.
MAX_TERMS, MIN_TOXIC_DOCS = 4000, 5
#: A term's share of toxic documents must be this many times its share of the others.
MIN_RATIO = 20.0
#: Lengths of the stems that may mark a family of words.
STEM_LETTERS = range(4, 8)
NEAR_WORDS = 5
TREES, DEPTH = 20, 4
THRESHOLD = 0.7

#: Common insults in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch clown coward cretin dumb fool freak garbage idiot imbecile jerk liar loser lunatic moron pathetic
pig psycho scum stupid trash ugly vermin worthless disgusting
arschloch blödmann depp dumm feigling idiotisch schwachkopf trottel abschaum
abruti connard crétin débile imbécile merde minable ordure salaud
basura cabrón cobarde estúpido gilipollas idiota imbécil inútil mierda payaso
""".split()
#: Second-person words in the same languages.
YOU = """
you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos
tú ti usted ustedes vosotros vuestro
""".split()
#: Signs that stand for letters in disguised spellings.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": ""}


def _terms():
    """Starts a task's function from texts to their distinct words and stems."""
    import re

    letters = re.compile(r"[^\W\d_]+")

    def one(text):
        words = set(letters.findall((text or "").lower()))
        return sorted(words | {w[:n] + "*" for w in words for n in STEM_LETTERS if len(w) > n})

    return lambda texts: [[one(t) for t in texts]]


def learn_lexicon(texts: DataFrame) -> list[str]:
    """Words, and stems ending in *, that mark the texts with label 1; MAX_TERMS at most.

    Copies of one text count once."""
    distinct = texts.groupBy(F.xxhash64("text").alias("_text")).agg(F.max("label").alias("label"), F.first("text").alias("text"))
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    sizes = distinct.agg(toxic, clean).first()
    if not sizes[0] or not sizes[1]:
        return []
    ratio = (F.col("toxic") / sizes[0]) / ((F.col("clean") + 0.5) / sizes[1])
    terms = with_computed(distinct.select("label", "text"), "terms array<string>", _terms, drop=["text"])
    found = (
        terms.select("label", F.explode("terms").alias("term")).groupBy("term")
        .agg(toxic.alias("toxic"), clean.alias("clean"))
        .where((F.col("toxic") >= MIN_TOXIC_DOCS) & (ratio >= MIN_RATIO))
        .orderBy(F.desc("toxic"), "term").limit(MAX_TERMS)
    )
    return [r["term"] for r in found.collect()]


def _features(lexicon: list[str]):
    def start():
        import re
        from bisect import bisect_left

        letters = re.compile(r"[^\W\d_]+")
        # from the start of a word and without going back, so that long words take linear time
        mixed = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[0134578@$!*]++[^\W\d_]++)++")
        plain = str.maketrans(LOOKALIKES)
        insults, you = set(INSULTS), set(YOU)
        learned = {t for t in lexicon if t[-1] != "*"}
        stems = {t[:-1] for t in lexicon if t[-1] == "*"}
        heads = {s[: STEM_LETTERS[0]] for s in stems}
        upper = bytes(range(ord("A"), ord("Z") + 1))

        def rate(raw: bytes, signs: bytes) -> float:
            return (len(raw) - len(raw.translate(None, signs))) / max(1, len(raw))

        def one(text: str | None) -> list[float]:
            text = text or ""
            low, raw = text.lower(), text.encode()
            words = letters.findall(low)
            n = max(1, len(words))
            built_in = [i for i, w in enumerate(words) if w in insults]
            known = [i for i, w in enumerate(words) if w in learned]
            stemmed = [i for i, w in enumerate(words) if w[: STEM_LETTERS[0]] in heads and any(w[:n] in stems for n in STEM_LETTERS if n < len(w))]
            marked = sorted({*built_in, *known, *stemmed})
            persons = [i for i, w in enumerate(words) if w in you]
            near = sum((k := bisect_left(persons, i - NEAR_WORDS)) < len(persons) and persons[k] <= i + NEAR_WORDS for i in marked)
            disguised = mixed.findall(low)
            uncovered = sum(w.translate(plain) in insults or w.translate(plain) in learned for w in disguised)
            return [
                len(built_in) / n,
                len(known) / n,
                len(stemmed) / n,
                float(len(marked) + uncovered),
                near / n,
                len(persons) / n,
                rate(raw, upper),
                rate(raw, b"!?"),
                rate(raw, b".,;:'\"()-"),
                len(disguised) / n,
                uncovered / n,
                float(n),
            ]

        return lambda texts: [[one(t) for t in texts]]

    return start


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> DataFrame:
    """`doc_id`, `held_out`, `score` (0 to 1) and `predicted` for each row of `docs`.

    `labels` has `doc_id` and `toxic`. Null and empty texts have no words and get the score
    of such features. If the training labels are all alike, every score is their value, and
    0 without any."""
    chosen = stage(training_labels(labels, "toxic", most), "toxicity_labels")
    part = F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(8))  # 0-3: lexicon, 4-6: trees, 7: calibration
    lexicon = learn_lexicon(labelled_texts(docs, chosen.where(part < 4)))
    rows = with_computed(docs.select("doc_id", "text"), "features array<double>", _features(lexicon), drop=["text"])
    rows = stage(rows, "toxicity_features").withColumn("held_out", remainder(F.col("doc_id"), FOLDS) == HELD_OUT)
    known = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).withColumn("features", array_to_vector("features"))
    known = stage(known.select("_id", "label", "features", part.alias("part")), "toxicity_training")
    trees_on, rest = known.where("part between 4 and 6"), known.where("part = 7")
    seen = {frame: {r["label"] for r in frame.select("label").distinct().collect()} for frame in (trees_on, rest)}
    if len(seen[trees_on]) < 2:
        score = F.lit(max(seen[trees_on], default=0.0))
        return rows.select("doc_id", "held_out", score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7, labelCol="label", featuresCol="features").fit(trees_on)
    raw = vector_to_array("probability")[1].alias("raw")
    scored = trees.transform(rows.withColumn("features", array_to_vector("features"))).select("doc_id", "held_out", raw)
    if len(seen[rest]) == 2:
        calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(trees.transform(rest).select("label", raw))
        # the calibrated values have steps; a little of the trees' output keeps their order
        scored = calibration.transform(scored).withColumn("score", 0.99 * F.col("prediction") + 0.01 * F.col("raw"))
    else:
        scored = scored.withColumn("score", F.col("raw"))
    return without(scored, ["raw", "prediction"]).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each row of `documents`, learned from `labels`."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
