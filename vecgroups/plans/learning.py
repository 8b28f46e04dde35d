"""Jobs that fit models to the stored vectors to make later searches cheaper or more accurate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, exp, lit

from vecgroups import defaults
from vecgroups.functions.countmin import CountMin
from vecgroups.operators import basis, screening, sketches
from vecgroups.operators.tiling import Tiling
from vecgroups.plans.inputs import stored_vectors
from vecgroups.sources.output import OutputWriter
from vecgroups.sources.tables import read_table


def learn_sketch_correction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    epsilon: float = defaults.EPSILON
) -> DataFrame:
    """Fit the sketch overestimation bias on individual vectors and correct the estimates for listed triples.

    Writes ``slopes``, with one row per vector length.

    Returns ``entry_id, n, estimate, slope, corrected`` for every entry that has a sum; the correction is
    the slope times the squared mean of the sum.
    """
    writer = OutputWriter(spark, "learn_sketch_correction", output_dir)
    vectors = stored_vectors(spark, data_dir)
    sketch = CountMin(epsilon)
    vector_estimates = sketches.variance_estimates(vectors, [], [sketch])
    slopes = writer.write("slopes", sketches.fit_bias_slopes(vector_estimates))
    triple_estimates = sketches.listed_estimates(
        read_table(spark, data_dir, "listed_triples"), vectors, sketch
    )
    corrected = sketches.apply_bias_correction(triple_estimates, slopes)
    return corrected.select("entry_id", "n", "estimate", "slope", "corrected")


def learn_set_basis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, count: int = 5
) -> DataFrame:
    """Fit the top ``count`` principal components of each stored set and compute their explained variance ratio.

    Writes the component ``directions`` and each vector's projected ``coordinates``.

    Returns ``set_id, n, k, n_vectors, kept_share`` for every set, length and number of components, omitting
    groups whose vectors are all constant.
    """
    writer = OutputWriter(spark, "learn_set_basis", output_dir)
    tiling = basis.basis_tiling(stored_vectors(spark, data_dir))
    directions = writer.write("directions", basis.fit_directions(tiling, count))
    writer.write("coordinates", basis.project(tiling, directions))
    return basis.explained_variance_ratios(tiling, directions, count)


def learn_pair_screen(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tau: float = defaults.LOW_TAU
) -> DataFrame:
    """Score each stored pair by its probability of belonging to a triple with variance at most ``tau``.

    Writes the labelled ``pairs`` and the ``model``, and reports held-out ROC AUC alongside a baseline that
    ranks pairs by the variance of their sum. If there is no training data, every pair scores 0.5.

    Returns ``set_id, id1, id2, completes, held_out, score`` for every pair.
    """
    writer = OutputWriter(spark, "learn_pair_screen", output_dir)
    pairs = writer.write(
        "pairs",
        screening.build_labelled_pairs(Tiling(stored_vectors(spark, data_dir)), tau),
        n_training=count_if(~col("held_out")),
        n_held_out=count_if("held_out"),
    )
    score = lit(0.5)
    if writer.figures["n_training"]:
        model = screening.train_classifier(pairs)
        model.save(writer.path("model"))
        score = screening.score(model)
    held_out = pairs.filter("held_out")
    writer.report(
        held_out_auc=screening.area_under_roc(held_out, score),
        pair_variance_auc=screening.area_under_roc(
            held_out, exp(-col("log_pair_variance"))
        ),
    )
    return pairs.select(
        "set_id", "id1", "id2", "completes", "held_out", score.alias("score")
    )
