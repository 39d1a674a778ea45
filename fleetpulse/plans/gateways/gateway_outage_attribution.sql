SELECT position_id, facility_id, last_signal_at, if(silent, 'Não', 'Sim') AS connected,
       if(explained, 'Gateway Offline', 'Normal') AS problem
FROM diagnosed
