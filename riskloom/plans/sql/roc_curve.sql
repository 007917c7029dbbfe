SELECT model_name, threshold, positives, negatives, tp, fp, tpr, fpr FROM cohort_curves WHERE cohort = 'holdout'
