import pytest

from sparkworks.plans import text as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.word_counts_to_text, jobs.WORD_COUNT_SQL),
    (jobs.prefix_counts_to_text, jobs.PREFIX_WORD_COUNT_SQL),
    (jobs.space_counts_to_text, jobs.SPACE_WORD_COUNT_SQL),
    (jobs.sorted_counts_to_file, jobs.SORTED_WORD_COUNT_SQL),
    (jobs.warehouse_regex_counts, jobs.REGEX_WORD_COUNT_SQL),
    (jobs.inverted_index, jobs.INVERTED_INDEX_SQL),
    (jobs.first_sentences, jobs.FIRST_SENTENCE_SQL),
    (jobs.tokenized_lines, jobs.TOKENIZE_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_text_job_matches_sql(spark, small_dir, odd_dir, job, sql, which):
    base = small_dir if which == "small" else odd_dir
    assert_same(job(spark, base), base, sql)


def test_word_count_reads_every_file_of_a_folder(spark, scratch):
    import os
    os.makedirs(os.path.join(scratch, "in", "sub"))
    with open(os.path.join(scratch, "in", "a.txt"), "w") as fh:
        fh.write("the cat\n\n the\tend\r\n")
    with open(os.path.join(scratch, "in", "sub", "b.txt"), "w") as fh:
        fh.write("The cat.\n")
    got = {r.word: r.n for r in jobs.word_count_folder(spark, os.path.join(scratch, "in")).collect()}
    assert got == {"the": 2, "cat": 1, "end": 1, "The": 1, "cat.": 1}
