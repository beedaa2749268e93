-- uses: halves
SELECT game_pk, inning_topbot || '_1st' AS half_inning, label FROM halves
