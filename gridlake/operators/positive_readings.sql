-- Raw readings whose actual and forecast are both above zero.
SELECT * FROM readings WHERE actual_load_mw > 0 AND forecast_load_mw > 0
