"""DuckDB reference queries for the evaluation jobs."""

from labelloom.plans.common_sql import (
    LABEL_CTES,
    MODEL_CTES,
    STANDARD_THRESHOLDS,
    codes,
    f2,
    threshold_sweep_ctes,
)

_SIGMOID_OUTCOME_CTES = f"""{MODEL_CTES},
outcomes as (
    select model_name, image_id, threshold, count(*) filter (y) as actual,
           count(*) filter (sigmoid > threshold) as predicted, count(*) filter (y and sigmoid > threshold) as hits
    from (select *, {STANDARD_THRESHOLDS} as threshold from case_cells) group by all)"""

FBETA_AT_THRESHOLDS = f"""with {_SIGMOID_OUTCOME_CTES}
select model_name, threshold, count(*) as cases,
       avg(case when hits > 0 then 5 * hits / (actual + 4 * predicted) else 0 end) as f_half,
       avg(case when hits > 0 then 2 * hits / (actual + predicted) else 0 end) as f1,
       avg({f2("hits", "actual", "predicted")}) as f2
from outcomes group by all"""

CONFUSION_AT_THRESHOLDS = f"""with {_SIGMOID_OUTCOME_CTES}
select model_name, threshold, sum(hits)::bigint as true_positives, sum(predicted - hits)::bigint as false_positives,
       sum(actual)::bigint as true_labels, true_positives / (false_positives + 1) as ratio
from outcomes group by model_name, threshold"""

CONFUSION_WITH_CLASS_THRESHOLDS = f"""with {MODEL_CTES}
select model_name, count(*) filter (y and sigmoid > own_threshold) as true_positives,
       count(*) filter (not y and sigmoid > own_threshold) as false_positives, count(*) filter (y) as true_labels,
       true_positives / (false_positives + 1) as ratio
from case_cells group by model_name"""

F2_THRESHOLD_SWEEP = f"""with {MODEL_CTES}, {threshold_sweep_ctes("case_cells", "model_name")}
select model_name, pct::int as threshold_pct, f2, predicted_labels from sweep"""

BEST_THRESHOLD = f"with {MODEL_CTES}, {threshold_sweep_ctes('case_cells', 'model_name')} select * from best"

TOPK_ACCURACY = f"""with {MODEL_CTES},
targets as (
    select model_name, is_target,
           row_number() over (partition by model_name, image_id order by x desc, class_idx) as place
    from case_cells qualify is_target)
select model_name, k, count(*) as cases, count(*) filter (place <= k) as hits, hits / cases as accuracy
from (select *, unnest([1, 10, 100]) as k from targets) group by model_name, k"""

CLASS_ERROR_REPORT = f"""with {MODEL_CTES}, {threshold_sweep_ctes("case_cells", "model_name")}
select model_name, label_code, count(*) filter (y and score > threshold) as true_positives,
       count(*) filter (not y and score > threshold) as false_positives,
       count(*) filter (y and score <= threshold) as false_negatives,
       (select count(*) from human_labels where label_name = label_code) as train_counts, description
from case_cells join best using (model_name) left join class_descriptions using (label_code)
group by model_name, label_code, description"""

ENSEMBLE_THRESHOLDS = f"""with {MODEL_CTES},
subsets as (
    select members, unnest(string_split(members, '+')) as model_name
    from (select unnest(['net_a', 'net_b', 'net_c', 'net_a+net_b', 'net_a+net_c', 'net_b+net_c',
                         'net_a+net_b+net_c']) as members)),
subset_cells as (
    select members, image_id, class_idx, label_no is not null as y, avg(score) as score
    from mean_cells join subsets using (model_name) left join truth using (image_id, label_code)
    where image_id in (select image_id from ensemble_cells where models = 3)
      and image_id in (select image_id from tuning_labels)
    group by all),
{threshold_sweep_ctes("subset_cells", "members")}
select * from best"""

TTA_PASS_GAIN = f"""with {MODEL_CTES},
pass_cells as (
    select model_name, last_pass, image_id, class_idx, y, avg(c.score) as score
    from case_cells join cells c using (model_name, image_id, class_idx)
    join (select distinct model_name, tta_pass as last_pass from model_outputs) using (model_name)
    where c.tta_pass <= last_pass group by all),
{threshold_sweep_ctes("pass_cells", "model_name, last_pass")}
select * from best"""

SUBMISSION_F2 = f"""
with lines as (
    select file_name, t.image_id as tuning_id, list_distinct({codes("s.labels")}) as predicted,
           list_distinct({codes("t.labels")}) as actual, len(list_intersect(predicted, actual)) as hits
    from submissions s left join tuning_labels t using (image_id))
select file_name, (select count(*) from tuning_labels) as cases,
       (select count(*) from tuning_labels) - count(tuning_id) as cases_missing,
       sum({f2("hits", "len(actual)", "len(predicted)")}) / (select nullif(count(*), 0) from tuning_labels) as f2
from lines group by file_name"""

NAIVE_BASELINE_F2 = f"""with {LABEL_CTES},
frequent as (
    select coalesce(list(label_code order by counts desc, label_code), []) as codes
    from (select label_code, count(*) as counts from tuning_codes group by all)),
lists as (
    select top_n::int as top_n, codes[1:top_n] as predicted
    from (select *, unnest(range(1, 11)) as top_n from frequent)),
tuning as (select list_distinct({codes("labels")}) as actual, unnest(range(1, 11)) as top_n from tuning_labels)
select lists.top_n, coalesce(array_to_string(predicted, ' '), '') as labels,
       avg({f2("len(list_intersect(predicted, actual))", "len(actual)", "len(predicted)")})
           filter (actual is not null) as f2
from lists left join tuning using (top_n) group by lists.top_n, predicted"""
