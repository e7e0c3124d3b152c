"""The SQL-checked jobs on tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from tests.conftest import assert_same, data_root
from toxiscope.plans import features as fe
from toxiscope.plans import messages as ms
from toxiscope.plans import metrics as me
from toxiscope.plans import preparation as prep
from toxiscope.plans import profiles as pr


@pytest.fixture(scope="module")
def odd():
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the size factors")
    return path


CASES = [
    (prep.build_corpus, prep.CORPUS_SQL), (prep.rank_in_class, prep.RANKED_MERGED_SQL),
    (prep.holdout_split, prep.TABLE_SPLIT_SQL), (prep.cap_per_class, prep.CAPPED_TABLE_SQL),
    (prep.seeded_holdout_split, prep.SEEDED_SPLIT_SQL), (prep.corpus_table_drift, prep.TABLE_DRIFT_SQL),
    (prep.top_k_per_class, prep.TOP_ROWS_PER_CLASS_SQL), (prep.class_balance_report, prep.BALANCE_REPORT_SQL),
    (pr.annotation_vote_audit, pr.VOTE_AUDIT_SQL), (pr.label_value_profile, pr.LABEL_VALUE_PROFILE_SQL),
    (pr.reject_unusable_texts, pr.UNUSABLE_TEXTS_SQL), (pr.published_corpus_summary, pr.CORPUS_TABLE_SUMMARY_SQL),
    (pr.class_text_length_profile, pr.TEXT_LENGTH_PROFILE_SQL), (fe.tokenize_texts, fe.TOKENS_SQL),
    (me.roc_auc_exact, me.EXACT_AUC_SQL), (ms.decode_messages_json, ms.DECODED_SQL),
    (ms.ingested, ms.INGESTED_SQL), (ms.validate_message_payloads, ms.PAYLOAD_PROBLEMS_SQL),
    (ms.drop_producer_retries, ms.WITHOUT_RETRIES_SQL), (ms.late_message_report, ms.LATE_RECORDS_SQL),
    (ms.top_replayed_messages, ms.TOP_TEXTS_SQL), (ms.replay_fidelity, ms.REPLAY_FIDELITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
