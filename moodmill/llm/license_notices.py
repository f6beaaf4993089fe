"""Default phrases and templates for licence detection."""

# Phrases that identify a licence wherever their words appear consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Single sentences from the standard notices and texts of common licences, keyed by label.
TEMPLATES = {
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License"),
    "agpl": ("GNU Affero General Public License",),
    "gfdl": ("under the terms of the GNU Free Documentation License",),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "mpl": ("subject to the terms of the Mozilla Public License",),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "cc0": ("CC0 1.0 Universal",),
    "cc-by": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "all-rights-reserved": (
        "All rights reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or "
        "by any means without the prior written permission of the publisher",
    ),
}
