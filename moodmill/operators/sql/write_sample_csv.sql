SELECT text, label FROM labelled_lines
