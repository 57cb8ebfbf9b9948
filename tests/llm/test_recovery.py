"""Jobs that number rows across tasks must stay deterministic if shuffle output is lost mid-run."""

import pytest

from tests.llm.samples import generate_text, write_corpus
from tests.support import rows
from tillwise.llm import jobs


@pytest.mark.parametrize("job", [jobs.token_file_contents, jobs.balanced_shards])
def test_results_are_unchanged_after_shuffle_output_loss(
    request, spark, as_if_large, tmp_path, job
):
    data_dir = write_corpus(
        tmp_path, [(n, generate_text(n % 30, n)) for n in range(300)]
    )
    expected = rows(job(spark, data_dir))
    request.getfixturevalue("losing_shuffle_output")
    assert rows(job(spark, data_dir)) == expected
