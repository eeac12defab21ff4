"""DuckDB reference query for the label profile refresh, computed by comparing two full rebuilds."""

from labelloom.plans.common_sql import LABEL_CTES

REFRESHED_PROFILES = f"""
with staff_labels as (select * from human_labels where origin = 'staff'),
before as (with human_labels as (select * from staff_labels), {LABEL_CTES} select * from folded),
after as (with {LABEL_CTES} select * from folded)
select image_id, array_to_string(a.labels, ' ') as labels, a.total_counts, a.rare_counts,
       case when b.image_id is null then 'inserted' when a.labels <> b.labels then 'relabelled'
            when a.total_counts <> b.total_counts then 'recounted' else 'unchanged' end as status
from after a left join before b using (image_id)"""
