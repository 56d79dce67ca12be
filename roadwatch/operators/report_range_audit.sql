-- Reports breaking the documented ranges, one row per broken rule.
SELECT arrival, vid, 'spd_range' AS rule FROM position_reports WHERE spd NOT BETWEEN 0 AND 100
UNION ALL SELECT arrival, vid, 'lane_range' FROM position_reports WHERE lane NOT BETWEEN 0 AND 4
UNION ALL SELECT arrival, vid, 'dir_range' FROM position_reports WHERE dir NOT IN (0, 1)
UNION ALL SELECT arrival, vid, 'seg_range' FROM position_reports WHERE seg NOT BETWEEN 0 AND 99
UNION ALL SELECT arrival, vid, 'pos_range' FROM position_reports WHERE pos NOT BETWEEN 0 AND 527999
