"""DuckDB reference queries for the label profiling reports."""

from labelloom.plans.common_sql import LABEL_CTES

_COUNT_AGGREGATES = "count(*) as label_rows, count(distinct image_id) as images, count(distinct label_name) as classes"

LABEL_FUNNEL = f"""
with trainable as (select * from human_labels where label_name in (select label_code from trainable_classes)),
positive as (select * from trainable where confidence = 1),
usable as (
    select * from positive where image_id not in ('', 'b10c4e7d90a35f21', 'b10c82f6c15d7e08', 'b10cd93a6b2041fc'))
select 1 as stage_no, 'all' as stage, {_COUNT_AGGREGATES} from human_labels
union all select 2, 'trainable', {_COUNT_AGGREGATES} from trainable
union all select 3, 'positive', {_COUNT_AGGREGATES} from positive
union all select 4, 'usable_image', {_COUNT_AGGREGATES} from usable"""

LABEL_SOURCE_PROFILE = f"""
select 'human' as label_source, {_COUNT_AGGREGATES} from human_labels union all select 'machine', {_COUNT_AGGREGATES} from machine_labels"""

TOP_CLASS_COVERAGE = f"""with {LABEL_CTES}
select top_n, count(label_code) as classes, coalesce(sum(counts), 0)::bigint as label_rows,
       sum(counts) / (select sum(counts) from ranking) as share,
       count(*) filter (label_code in (select label_code from tuning_codes)) as tuning_classes_covered,
       (select count(distinct label_code) from tuning_codes) as tuning_classes
from (select unnest([100, 200, 500, 1000, 2000]) as top_n) left join ranking on class_idx < top_n group by top_n"""

TOP_TUNING_CLASSES = f"""with {LABEL_CTES}
select label_code, row_number() over (order by count(*) desc, label_code)::int as place, count(*) as counts, description
from tuning_codes left join class_descriptions using (label_code) group by label_code, description
qualify place <= 20"""

DESCRIBED_LABELS = """
select row_no, image_id, label_name, confidence, description
from human_labels left join class_descriptions on label_name = label_code
where label_name in (select label_code from trainable_classes)"""

LABEL_COUNT_CUTOFFS = f"""with {LABEL_CTES},
sizes as (select obj_num as max_labels, count(*) as images from folded group by all),
shown as (select distinct obj_num, unnest(labels) as label_code from folded)
select max_labels, images, (select count(*) from folded where obj_num <= max_labels) as images_kept,
       (select avg((obj_num <= max_labels)::int) from folded) as share_kept,
       (select count(distinct label_code) from shown where obj_num <= max_labels) as classes_kept
from sizes"""

TUNING_OVERLAP = """
select (select count(*) from sample_submission semi join tuning_labels using (image_id)) as in_both,
       (select count(*) from sample_submission anti join tuning_labels using (image_id)) as only_listed,
       (select count(*) from tuning_labels anti join sample_submission using (image_id)) as only_tuning"""
