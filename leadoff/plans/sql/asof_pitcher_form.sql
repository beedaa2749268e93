-- uses: logged_form
SELECT * FROM logged_form
