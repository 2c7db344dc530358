SELECT case_id, control_id, row_number() OVER (PARTITION BY case_id ORDER BY lot)::INT AS draw_rank, yob_gap
FROM candidate_pairs
QUALIFY draw_rank <= 5
