"""Multinomial logistic regression that predicts a game's winner from the feature table."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    when,
)

from rookery.functions.labels import classify
from rookery.plans.games.model import WINNERS
from rookery.runtime import create_small_dataframe

PROBABILITY_COLUMNS = {winner: f"p_{winner.lower()}" for winner in WINNERS}
MAX_ITERATIONS = 5_000

# Bound the rating difference with tanh to limit the effect of implausible ratings.
_FEATURE_EXPRESSIONS = {
    "edge": "4 * tanh(rating_diff / 800)",
    "mismatch": "abs(4 * tanh(rating_diff / 800))",
    "log_turns": "ln(turns) - 4",
    "white_moved_last": "2 * (turns % 2) - 1",
    "is_rated": "2 * rated - 1",
    "log_experience": "log10(white_experience)",
}

# One synthetic row per class with these neutral values keeps all probabilities above zero, even for unseen classes.
_FEATURE_DEFAULTS = {
    "rating_diff": 0,
    "turns": 60,
    "rated": 1,
    "opening_shortname": "",
    "white_experience": 1,
}


def train(
    features: DataFrame, reg_param: float = 0.01, tolerance: float = 1e-6
) -> PipelineModel:
    """Fit the model to labelled games until it converges. Openings are one-hot encoded; unseen ones have no effect."""
    labelled = features.select(*_FEATURE_DEFAULTS, "label")
    synthetic_rows = create_small_dataframe(
        features.sparkSession,
        [(*_FEATURE_DEFAULTS.values(), winner) for winner in WINNERS],
        labelled.schema,
    )
    training_data = labelled.union(synthetic_rows).withColumn(
        "result", array_position(lit(list(WINNERS)), col("label")) - 1
    )
    feature_sql = ", ".join(
        f"CAST({expr} AS double) AS {name}"
        for name, expr in _FEATURE_EXPRESSIONS.items()
    )
    stages = [
        # Wrap the opening name in brackets because feature names must not be empty.
        SQLTransformer(
            statement=f"SELECT *, {feature_sql}, '[' || opening_shortname || ']' AS bracketed FROM __THIS__"
        ),
        StringIndexer(
            inputCol="bracketed", outputCol="opening_number", handleInvalid="keep"
        ),
        OneHotEncoder(inputCol="opening_number", outputCol="opening"),
        VectorAssembler(
            inputCols=[*_FEATURE_EXPRESSIONS, "opening"], outputCol="features"
        ),
        LogisticRegression(
            labelCol="result",
            family="multinomial",
            regParam=reg_param,
            maxIter=MAX_ITERATIONS,
            tol=tolerance,
        ),
    ]
    model = Pipeline(stages=stages).fit(training_data)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the model did not converge in {MAX_ITERATIONS} iterations"
        )
    return model


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add a probability column per class, and the most probable class as ``predicted``."""
    probabilities = {
        name: col("probability")[index]
        for index, name in enumerate(PROBABILITY_COLUMNS.values())
    }
    scored = (
        model.transform(features)
        .withColumn("probability", vector_to_array("probability"))
        .withColumns(probabilities)
    )
    predicted_label = classify(
        {
            winner: col(name) == greatest(*probabilities)
            for winner, name in PROBABILITY_COLUMNS.items()
        }
    )
    return scored.select(
        *features.columns, *probabilities, predicted_label.alias("predicted")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Return a single row with the number of scored ``games``, the mean ``log_loss`` and the ``accuracy``."""
    true_class_probability = coalesce(
        *(
            when(col("label") == winner, col(name))
            for winner, name in PROBABILITY_COLUMNS.items()
        )
    )
    return scored.agg(
        count("*").alias("games"),
        avg(-log(true_class_probability)).alias("log_loss"),
        avg((col("predicted") == col("label")).cast("int")).alias("accuracy"),
    )
