SELECT * EXCLUDE (dt), epoch_ms(ts)::DATE AS change_date FROM change_log
