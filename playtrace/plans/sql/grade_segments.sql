SELECT role, segment_no, mark, seqs FROM grade_seg
