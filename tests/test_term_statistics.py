"""Term statistics computed over batches of documents."""

from reviewlens.operators.tfidf import term_statistics


def test_terms_are_counted_without_exploding_tokens(spark, configure, capsys):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    token_lists = [
        ["a", "b", "a"],
        ["a", ""],
        None,
        None,
        [],
        [],
        ["b", "b"],
        None,
        ["a", ""],
    ]
    documents = spark.createDataFrame(
        [(tokens,) for tokens in token_lists], "tokens array<string>"
    )
    statistics = term_statistics(documents.coalesce(1))
    actual = {row.term: (row.occurrences, row.df) for row in statistics.collect()}
    assert actual == {"a": (4, 3), "b": (3, 2), "": (2, 2), None: (0, 6)}
    statistics.explain()
    assert "explode" not in capsys.readouterr().out
    assert term_statistics(documents.where("tokens IS NULL")).isEmpty()
