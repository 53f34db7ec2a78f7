import pytest

from rookery.runtime import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over column ``x`` and maps each input value to its result."""

    def evaluate_expression(expression, values, sql_type="string") -> dict:
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"x {sql_type}"
        )
        return dict(
            zip(
                values,
                (result for (result,) in df.select(expression).collect()),
                strict=True,
            )
        )

    return evaluate_expression
