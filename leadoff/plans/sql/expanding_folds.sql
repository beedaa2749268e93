-- uses: folds
SELECT fold, sample_id, row_no, split FROM folds
