from pyspark.sql.functions import col

from rookery.functions.labels import classify, cut, flag, standardize


def test_flag_treats_null_as_false(evaluate):
    expected = {4: True, 5: False, None: False}
    assert evaluate(flag(col("x") < 5), expected, "bigint") == expected


def test_classify_uses_first_match_and_defaults_on_null(evaluate):
    length_label = classify({"Short": col("x") < 20, "Medium": col("x") <= 40}, "Long")
    expected = {19: "Short", 20: "Medium", 40: "Medium", 41: "Long", None: "Long"}
    assert evaluate(length_label, expected, "bigint") == expected


def test_cut_bins_include_upper_bound(evaluate):
    expected = {
        0: None,
        1400: "low",
        1401: "medium",
        1800: "medium",
        3000: "high",
        3001: None,
        None: None,
    }
    assert (
        evaluate(
            cut("x", [0, 1400, 1800, 3000], ["low", "medium", "high"]),
            expected,
            "bigint",
        )
        == expected
    )


def test_standardize_replaces_only_exact_aliases(evaluate):
    expected = {
        "US": "United States",
        "us": "us",
        " US": " US",
        "Spain": "Spain",
        "": "",
        None: None,
    }
    assert (
        evaluate(
            standardize("x", {"United States": ["US", "USA"], "Spain": ["ES"]}),
            expected,
        )
        == expected
    )
