-- All stop times of trips that call at a terminus stop.
-- Reference query in DuckDB SQL over the input tables registered as views under their names.
WITH ls AS (SELECT DISTINCT stop_id FROM stops WHERE mode = 'municipal' AND contains(stop_name, '(Ponto Final)')), hit AS (SELECT DISTINCT trip_id, mode FROM stop_times WHERE stop_id IN (SELECT stop_id FROM ls)) SELECT st.trip_id, st.stop_sequence, st.mode, st.stop_id FROM stop_times st SEMI JOIN hit ON hit.trip_id = st.trip_id AND hit.mode = st.mode
