-- Valid logged scores of labelled applications.
SELECT * FROM candidate_scores JOIN applicant_groups USING (sk_id_curr) WHERE pd BETWEEN 0 AND 1
