"""Jobs whose whole result SQL can state."""

import pytest

from compare import duck, same_rows
from tessera.llm import jobs


@pytest.mark.parametrize("job,sql", [(jobs.exact_duplicate_groups, jobs.EXACT_DUPLICATE_GROUPS_SQL),
                                     (jobs.page_url_verdicts, jobs.URL_VERDICTS_SQL),
                                     (jobs.ranked_documents, jobs.RANKED_DOCUMENTS_SQL)], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, sf, odd, job, sql):
    for folder in (sf, odd):
        ok, why = same_rows(job(spark, folder), duck(folder), sql)
        assert ok, why
