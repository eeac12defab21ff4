"""DuckDB reference queries for the scoring jobs."""

from labelloom.plans.common_sql import MODEL_CTES, head_cells

OUTPUT_CHECKS = f"""with {MODEL_CTES},
marked as (
    select *, image_id in (select image_id from sample_submission) as listed, not (wrong_length or not_finite) as sound
    from checked_outputs)
select model_name, tta_pass, count(*) as delivered, count(distinct image_id) as images,
       count(distinct image_id) filter (m.wrong_length) as wrong_length,
       count(distinct image_id) filter (m.not_finite and not m.wrong_length) as not_finite,
       count(distinct image_id) filter (sound) as usable,
       count(distinct image_id) filter (not listed) as unknown_images,
       (select count(*) from sample_submission) - count(distinct image_id) filter (sound and listed) as missing_images
from marked m group by model_name, tta_pass"""

HEAD_SCORES = f"""with {MODEL_CTES}, {head_cells("net_a", "(select image_id from usable_features)")}
select image_id, list(x order by class_idx) as logits, count_output
from head_logits join featured using (image_id) group by all"""

ACTIVATED_SCORES = f"""with {MODEL_CTES}
select model_name, image_id, tta_pass, list(score order by class_idx) as scores from cells group by all"""

TTA_MEAN_SCORES = f"""with {MODEL_CTES}
select model_name, image_id, passes, list(score order by class_idx) as scores from mean_cells group by all"""

SCORE_MATRIX_ROWS = f"""with {MODEL_CTES},
means as (select model_name, image_id, list(score::float order by class_idx) as scores from mean_cells group by all),
places as (select image_id, row_number() over (order by row_no, image_id) - 1 as matrix_row from sample_submission)
select model_name, matrix_row, image_id, scores
from (select *, unnest(['net_a', 'net_b', 'net_c']) as model_name from places)
left join means using (model_name, image_id)"""

ENSEMBLE_MEAN_SCORES = f"""with {MODEL_CTES}
select image_id, models, list(score order by class_idx) as scores from ensemble_cells group by all"""

TOP_CLASSES_PER_IMAGE = f"""with {MODEL_CTES}
select model_name, image_id,
       row_number() over (partition by model_name, image_id order by x desc, class_idx)::int as place,
       class_idx, label_code, description, score
from cells left join class_descriptions using (label_code) where tta_pass = 0 qualify place <= 10"""
