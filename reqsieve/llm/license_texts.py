"""Default phrases and templates for license scanning, as (label, text) pairs."""

# Phrases that count as a license mention wherever their words appear consecutively.
PHRASES = (
    ("cc-by", "CC BY"),
    ("gpl", "General Public License"),
    ("reserved", "All rights reserved"),
)

# Names, standard notices and opening sentences of common licenses. Licenses whose notices differ by a single
# word are listed by name only, so that one is not misclassified as the other.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "under the Apache License"),
    ("apache", "Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache"),
    ("bsd", "under the BSD License"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gfdl", "under the terms of the GNU Free Documentation License"),
    ("gpl", "under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("mpl", "subject to the terms of the Mozilla Public License"),
    (
        "reserved",
        "No part of this publication may be reproduced, stored in a retrieval system, or transmitted in any form or "
        "by any means",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
