"""DuckDB reference queries for the expected contents of the live tables once all input has been processed."""

from labelloom.plans.common_sql import (
    LABEL_CTES,
    MODEL_CTES,
    STANDARD_THRESHOLDS,
    f2,
    weight,
)
from labelloom.plans.validation_sql import CHECKPOINT_STEP_CTES

CLASS_COUNTS_SQL = f"""
select label_code, count(*) as counts, count(*) filter (confidence = 1) as positives, {weight("count(*)")} as weight
from human_labels join trainable_classes on label_name = label_code group by label_code"""

FOLDED_LABELS_SQL = f"with {LABEL_CTES} select image_id, array_to_string(labels, ' ') as labels, obj_num from folded"

PREDICTIONS_SQL = f"""with {MODEL_CTES}
select image_id, passes, coalesce(string_agg(label_code, ' ' order by class_idx) filter (score > 0.05), '') as labels
from mean_cells semi join sample_submission using (image_id) where model_name = 'net_a' group by image_id, passes"""

F2_AT_THRESHOLDS_SQL = f"""with {MODEL_CTES},
outcomes as (
    select model_name, image_id, threshold, count(*) filter (y) as actual,
           count(*) filter (score > threshold) as predicted, count(*) filter (y and score > threshold) as hits
    from (select *, {STANDARD_THRESHOLDS} as threshold from case_cells) group by all)
select model_name, threshold, count(*) as cases, avg({f2("hits", "actual", "predicted")}) as f2
from outcomes group by all"""

CURRENT_CHECKPOINTS_SQL = f"""with recursive {CHECKPOINT_STEP_CTES}
select run_id, (select count(*) from results r where r.run_id = s.run_id) as validations,
       max(iteration) filter (saved) as saved_iteration, arg_max(best_score, step) as best_score
from steps s group by run_id"""
