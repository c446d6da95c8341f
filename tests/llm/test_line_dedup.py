from tests.llm.corpus import assert_extra_columns_preserved, with_conflicting_columns
from tests.support.compare import physical_plan
from tiffin.llm.line_dedup import extract_host, strip_boilerplate


def test_boilerplate_ratio_is_computed_per_host(spark, nothing_broadcast):
    # All hosts are fictitious.
    pages = {
        "http://www.small.example/1": ("menu\nfirst\n\nmenu", "first\n"),
        "https://SMALL.example/2?q": (
            "menu\nsecond\n\nhalf\nhalf\nhalf",
            "second\n\nhalf\nhalf\nhalf",
        ),
        "http://small.example/3": ("menu", ""),
        "http://small.example/4": ("half\nmenu ", "half\nmenu "),
        "http://lonely.example/": ("only page", "only page"),
        **{
            f"http://large.example/{page}": (
                ("menu", "menu") if page < 4 else (None, None)
            )
            for page in range(9)
        },
        **dict.fromkeys(["not a url", None], ("stray\n ", " ")),
    }
    docs = spark.createDataFrame(
        [(url, text) for url, (text, _) in pages.items()], "url string, text string"
    )
    stripped_df = strip_boilerplate(
        docs, extract_host("url"), max_ratio=0.5, min_pages=2
    )
    assert dict(stripped_df.collect()) == {
        url: expected for url, (_, expected) in pages.items()
    }


def test_strips_large_number_of_boilerplate_lines(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(60_000))
    docs = spark.createDataFrame(
        [("a", f"{boilerplate}\nown {page}") for page in range(5)],
        "source string, text string",
    )
    assert sorted(row.text for row in strip_boilerplate(docs).collect()) == [
        f"own {page}" for page in range(5)
    ]


def test_preserves_extra_columns_without_shuffling_text(odd_docs):
    stripped_df = strip_boilerplate(odd_docs)
    assert "Exchange hashpartitioning" not in physical_plan(stripped_df)
    assert_extra_columns_preserved(
        strip_boilerplate(with_conflicting_columns(odd_docs)), stripped_df
    )
