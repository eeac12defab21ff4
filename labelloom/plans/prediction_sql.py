"""DuckDB reference queries for the results of the submission jobs."""

from labelloom.plans.common_sql import (
    LABEL_CTES,
    MODEL_CTES,
    codes,
    head_cells,
    threshold_sweep_ctes,
)

_TUNED_THRESHOLD = (
    "coalesce((select threshold from best where model_name = 'net_a'), 0.01)"
)
_CONCATENATED_LABELS = (
    f"coalesce(array_to_string({codes('a.labels')} || {codes('b.labels')}, ' '), '')"
)
_NUMBERED_LINES = """
select *, row_number() over (partition by file_name order by row_no, image_id) as line_no from submissions"""


def _submission_query(predictions_source: str, order: str = "class_idx") -> str:
    return f"""
select image_id, coalesce(string_agg(label_code, ' ' order by {order}), '') as labels
from sample_submission left join (select * from {predictions_source}) using (image_id) group by image_id"""


_TUNED_SUBMISSION = f"""
select *, {_TUNED_THRESHOLD} as threshold from ({_submission_query(f"mean_cells where model_name = 'net_a' and score > {_TUNED_THRESHOLD}")})"""

SUBMISSION_TUNED_ON_HELD_OUT = f"""with {MODEL_CTES},
{head_cells("net_a", "(select * from images where subset = 'val' and obj_num <= 10)")},
labelled_cells as (select h.*, list_contains(labels, label_code) as y from head_cells h join featured using (image_id)),
{threshold_sweep_ctes("labelled_cells", "model_name")}
{_TUNED_SUBMISSION}"""

SUBMISSION_TUNED_ON_TUNING = f"with {MODEL_CTES}, {threshold_sweep_ctes('case_cells', 'model_name')} {_TUNED_SUBMISSION}"

FIXED_THRESHOLD_SUBMISSION = f"""with {MODEL_CTES}
{_submission_query("mean_cells where model_name = 'slice_hi' and score > 0.2")}"""

ENSEMBLE_SUBMISSION = (
    f"with {MODEL_CTES} {_submission_query('ensemble_cells where score > 0.05')}"
)

SLICE_MODELS_SUBMISSION = f"""with {MODEL_CTES}, {threshold_sweep_ctes("case_cells", "model_name")},
predicted as (
    select * from mean_cells left join best using (model_name)
    where model_name in ('slice_lo', 'slice_hi') and score > coalesce(threshold, 0.01))
{_submission_query("predicted", order="model_name desc, class_idx")}"""

SOFTMAX_SUBMISSION = f"""with {MODEL_CTES}, {head_cells("net_full", "sample_submission")}
{_submission_query("head_cells where score > 0.03")}"""

TOP_THREE_SUBMISSION = f"""with {MODEL_CTES}, {head_cells("net_full", "sample_submission")}
{_submission_query("head_cells where place <= 3", order="place")}"""

NAIVE_SUBMISSION = f"""with {LABEL_CTES},
frequent as (
    select label_code, count(*) as counts from tuning_codes group by all order by counts desc, label_code limit 3)
select image_id,
       coalesce(nullif(t.labels, ''),
                (select string_agg(label_code, ' ' order by counts desc, label_code) from frequent), '') as labels,
       coalesce(t.labels <> '', false) as known
from sample_submission left join tuning_labels t using (image_id)"""

MERGED_SUBMISSIONS = f"""
select a.image_id, {_CONCATENATED_LABELS} as labels
from submissions a left join submissions b on b.file_name = 'sub_b' and a.image_id = b.image_id
where a.file_name = 'sub_a'"""

CONCATENATED_SUBMISSIONS = f"""with lines as ({_NUMBERED_LINES})
select a.line_no - 1 as ordinal, a.image_id, {_CONCATENATED_LABELS} as labels,
       coalesce(a.image_id = b.image_id, false) as same_image
from lines a left join lines b on b.file_name = 'sub_c' and a.line_no = b.line_no
where a.file_name = 'sub_a'"""

EXPORTED_LINES = f"select file_name, line_no, image_id, coalesce(labels, '') as labels from ({_NUMBERED_LINES})"
